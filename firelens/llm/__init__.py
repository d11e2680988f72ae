"""Operators that prepare text corpora for language-model training.

Each module is one operator with a DataFrame interface plus a function of
``(spark, data_dir)`` that applies it to the ``documents`` table of a folder:

* ``quality_rules``     -- rule-based quality verdicts in one projection
* ``jaccard_join``      -- near-duplicate documents by word n-gram similarity
* ``substring_dedup``   -- removal of passages that repeat across the corpus
* ``phrase_index``      -- benchmark passages found through a positional index
* ``language_id``       -- language by family, then by pairwise linear models
* ``sequence_packing``  -- documents packed into fixed-length token sequences
* ``ngram_lm``          -- Kneser-Ney language model over memory-mapped tables
* ``perplexity_filter`` -- quality threshold per language on that perplexity
* ``revisits``          -- web-archive revisit records resolved to responses
* ``slot_sharding``     -- balanced shards through a versioned slot map
* ``token_counts``      -- exact token count at every prefix of a text
* ``merkle_manifest``   -- hash tree over a table, with proofs for its rows
* ``collocations``      -- phrases whose words belong together

``tokens`` and ``hash_tables`` hold what several of them share.
"""
