"""Table lineage: edges from run metadata, and the reports, searches and audits built on them."""
