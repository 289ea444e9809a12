"""Distributed analytics over four kinds of data, written as Spark DataFrame jobs.

* climate: city temperature series against their own mean and against the global land baseline;
* accidents: hazard filters, radius search, nearest-place lookup and state/city reports;
* graph: link parsing, adjacency lists and a similarity-weighted page rank;
* mail: email cleaning, text features, naive Bayes, linear models and k-means, in batch and on a stream.

Every operator is a function from DataFrames to a DataFrame; ``meridian.plans`` wires them into end-to-end jobs
that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
