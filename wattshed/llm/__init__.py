"""Preparation of text corpora and embeddings for training language models.

Filters: ``quality`` and ``toxicity``. Deduplication: ``line_dedup``, ``line_bitmaps``, ``suffix_dedup``,
``jaccard`` and ``embedding_dedup``. Search: ``metric_search`` and ``hard_negatives``. Output: ``mixing``,
``sharding``, ``segmentation`` and ``alignment``. ``queries`` applies each of them to a directory of tables.

Every operator processes full texts of any length. The rest of the library does not depend on this package.
"""

from wattshed.session import register_pickle_by_value

register_pickle_by_value(__name__)
