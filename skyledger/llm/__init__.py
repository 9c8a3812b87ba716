"""Text preprocessing for language model training.

    toxicity         scores documents with a recurrent network trained on labelled examples
    jaccard          clusters near-duplicate documents by word shingle similarity
    fingerprints     finds near-duplicates by embedding edit distance into Hamming distance
    repeats          removes every passage that is duplicated anywhere in the corpus
    decontamination  detects overlap with benchmark items
    licenses         detects licence notices
    bpe              encodes text to token ids and decodes them
    chat             renders conversations with a loss mask
    sharding         partitions documents into evenly sized shards
    warc             reads and writes web archives

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
