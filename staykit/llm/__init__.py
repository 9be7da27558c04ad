"""Training-data preparation: operators over a corpus of text documents.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text``
(other columns are ignored, whatever their names) and returns a DataFrame
keyed by ``doc_id``. A null text counts as empty unless a function says
otherwise. Beside each operator stands a function of ``(spark, source_dir)``
that applies it to the ``documents`` table of a source folder.

* ``fingerprints``  threshold-scaled sketches for containment and likeness
* ``packing``       packing of tokenised documents into fixed-length sequences
* ``languages``     language identification by byte context models
* ``passages``      removal of repeated passages (words) and repeated lines
* ``neardup``       groups of near-duplicate documents
* ``exact``         groups of equal documents
* ``sharding``      contiguous shards of equal size
* ``secretscan``    credentials and other random strings in text
* ``bpe``           byte-pair encoding and decoding
"""
