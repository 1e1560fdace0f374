"""tallyspace: word statistics, class counts and point-set geometry as Spark jobs.

Three families of work over landed tables:

* text statistics over document lines (word counts, vocabulary size, word lengths),
* class statistics over labelled-record lines (counts per class, buckets and partitions),
* point-set geometry over coordinate lines and stored vectors (diameters, k-center,
  coresets and diversity maximization).

Every operator is a function from DataFrames to DataFrames; ``tallyspace.plans`` binds them
to the landed tables and ``tallyspace.streaming`` runs the incremental variants.
"""

__version__ = "0.1.0"
