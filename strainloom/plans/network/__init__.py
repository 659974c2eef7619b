"""Network analysis of strains connected by shared alleles, without the byte limit of the link lists."""
