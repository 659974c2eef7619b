"""Match the genotyping protocol files in a folder to their strains."""
