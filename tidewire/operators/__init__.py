"""DataFrame transformations. They write no tables and can be chained with ``DataFrame.transform``."""
