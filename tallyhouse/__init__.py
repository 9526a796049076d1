"""Count, rank, enrich and audit delimited invoice and catalog records with Spark."""
