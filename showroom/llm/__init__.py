"""Preparing text corpora for language-model training.

Operators over a documents table ``(doc_id, text, lang, source, n_chars)`` and
its companions: near-duplicate groups by an n-gram join and by signatures,
repeated-substring removal, tokenised binary files, quality rules, page text,
secret scans, token counts, sampled subword segmentation, language
identification, benchmark decontamination, whitened embeddings and ranked search. ``showroom.llm.jobs`` applies each to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions by value, so Python workers need no
# installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
