"""Diet analytics on Spark: build diet tables and food webs from raw predator-prey records."""

__version__ = "0.1.0"
