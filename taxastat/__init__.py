"""taxastat: consolidate a species taxonomy and conservation-status registers on Spark.

The library turns a national taxonomy (one row per scientific name), a register of
conservation statuses (one row per status of a taxon in a territory), a territory
table and a handful of patch lists into three analysis-ready tables:

* the species list: one row per accepted metropolitan taxon with its naturalist
  group, a search label and its national statuses;
* the regional table: per former region, every taxon's regional protection, red
  lists, departmental protection and determinant status;
* the legal texts: the distinct texts behind protection and directive codes.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
