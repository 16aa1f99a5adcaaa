"""Operators that turn a raw text corpus into training data for language models.

``html_text``        main content extraction from web pages using composite text density
``quality``          quality scoring using kernel ridge regression on document statistics
``personal_data``    PII detection (addresses, numbers) using fixed rules and bootstrapped contexts
``exact_dedup``      exact text deduplication
``jaccard_join``     near-duplicate text detection using a chosen-path join of word shingles
``chunk_dedup``      passage deduplication using content-defined chunking
``embedding_dedup``  near-duplicate vector detection using rotated binary codes
``token_counts``     token counting using a finite-state transducer
``mixing``           source mixing to target weights using a low-discrepancy schedule
``packing``          fixed-length sequence packing using non-negative least squares
``queries``          entry points that apply each operator to a directory of input tables

Operators select only the columns they need, so extra input columns cannot cause name collisions.
Nothing else in the library depends on this package.
"""
