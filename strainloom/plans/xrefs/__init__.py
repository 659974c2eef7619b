"""Cross-references: links between strains that share an owner or an allele."""
