"""vitrine: a Spark-native price-history pipeline for online hardware shops.

Stored listing pages become raw listings, raw listings become a parsed silver
zone, and the silver zone loads a keyed star schema. Side connectors read
delimited catalog exports, recorded search-API pages and turbine sensor files.
Every step is a DataFrame transformation, so Catalyst plans it and Spark
distributes it.
"""

__version__ = "0.1.0"
