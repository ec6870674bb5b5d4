"""Cricket analytics, implemented as transformations of match and delivery DataFrames."""
