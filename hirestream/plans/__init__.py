"""Query plan utilities: size estimation and lineage truncation using the shared checkpoint folder."""
