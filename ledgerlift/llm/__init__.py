"""Operators for preparing text corpora to train language models.

Each module holds one operator over DataFrames and the job that applies it to
a folder of tables; nothing else in the library imports this sub-package.

* ``toxicity``    subword classifier that scores texts
* ``ngram_lm``    stupid-backoff language-model scores
* ``urls``        allow/block rules spread over redirect and canonical links
* ``mixing``      sampling sources to target weights
* ``packing``     documents packed into fixed-length training sequences
* ``embeddings``  near-duplicate vectors through product quantisation
* ``ngram_join``  exact Jaccard join of word shingles with signature trees
* ``sketches``    bottom-k fingerprints of documents
* ``chat``        logged conversations collapsed and rendered
* ``records``     token ids in checksummed binary record files
* ``whitening``   strongest components of embeddings, scaled to unit deviation
* ``word_table``  texts encoded and decoded through a table of distinct words
* ``phrases``     collocations mined from a graph of overlapping phrases
"""
