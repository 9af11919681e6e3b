"""Training data preparation for language models, from raw web pages to token id files.

================== ===============================================================================
``web_pages``       Main content extraction using site style trees built on ``html_trees``
``quality``         Host-level quality rules
``classifier``      A co-trained quality classifier
``toxicity``        Toxic clause detection using the weighted transducers in ``toxic_grammar``
``language``        Language identification using Kneser-Ney character models
``near_duplicates`` Near-duplicate clustering using b-bit MinHash
``sampling``        Source mixing using the cube method, and exact uniform sharding
``tokens``          Byte-level BPE as a transducer, and patched frame-of-reference token files
``neighbours``      Nearest-neighbour search over balanced posting lists
``search``          Ranked lexical search using Block-Max MaxScore
``whitening``       Embedding whitening using QDWH spectral divide and conquer
================== ===============================================================================

This package must be importable on the executors. Intermediate tables are written to the directory
set by ``spark.checkpoint.dir``.
"""
