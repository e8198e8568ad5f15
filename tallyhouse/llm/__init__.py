"""Text corpus preparation for language model training.

``licenses``         licence notice detection using conditional compression.
``exact_dedup``      exact deduplication using an exchange of Golomb-coded fingerprints.
``near_dedup``       near-duplicate detection on word shingles, using prefix filters under several orderings.
``quality``          a quality classifier trained on trusted and unlabelled documents.
``toxicity``         a string-kernel support vector machine that is robust to obfuscated insults.
``decontamination``  benchmark leak detection, including items with changed numbers, names and units.
``mixing``           source mixing to target weights, with exact budgets.
``sharding``         a uniform shuffle into shards of exact sizes.
``token_counts``     byte-pair token counts.
``token_store``      token ids in binary shards, with a minimal perfect hash index.
``jobs``             jobs that apply these operators to the tables in a source directory.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Extra columns may have any names.
Operators that return the documents pass those columns through, except that an output column replaces an input
column of the same name. A text may be any length that fits in a task's memory, and is always read in full.
"""
