"""Jobs composed from the operators: reports, audits, overlap, the two catalogue
builds and their runners of (spark, source folder)."""
