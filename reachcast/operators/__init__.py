"""DataFrame-to-DataFrame transformations, parameterized by column name."""
