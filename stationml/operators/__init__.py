"""DataFrame transformations. They take DataFrames and models and do not depend on storage paths."""
