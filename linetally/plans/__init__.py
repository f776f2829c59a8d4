"""The analyses, one module per subject, each a function of DataFrames."""
