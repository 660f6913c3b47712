"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with ``doc_id`` (an integer) and ``text``, and read no other columns unless documented.

==================  ================================================================================
``quality_rules``   filters out texts whose characters or stop words are atypical for their language
``rule_ensemble``   learns a small set of interpretable quality rules from labels
``toxicity``        trains a character n-gram classifier on labelled data
``secret_scan``     detects and redacts credentials
``near_dedup``      clusters near-duplicate documents by word shingle similarity
``substring_dedup`` removes word sequences that appear in an earlier document
``suffix_dedup``    removes byte sequences that appear in an earlier document
``decontamination`` finds documents that contain benchmark items
``packing``         tokenizes documents and packs them into fixed-length sequences
``sharding``        writes documents as shards of bounded size
==================  ================================================================================

``queries`` applies each operator to a directory of tables. Nothing else in the library depends on this package.
"""
