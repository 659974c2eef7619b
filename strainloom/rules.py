"""Controlled vocabularies and limits for the catalogue and its downstream registry."""

# Access codes for public strains and for strains withheld by their owner.
PUBLIC_ACCESS = ("P",)
WITHHELD_ACCESS = ("R", "N", "C")

# Status codes: archived, archiving in progress, and not (yet) admitted to the archive.
ARCHIVED_STATUS = ("ARCHD",)
ARRIVING_STATUS = ("ARRD", "ARING")
UNLISTED_STATUS = ("ACCD", "EVAL", "RJCTD", "TNA")

# Phrases in a strain's name that allow it to be published before archiving completes.
EARLY_RELEASE_PHRASES = ("EUCOMM", "not yet")

# Placeholders that curators enter for missing values.
PLACEHOLDERS = ("Unknown at present", "N/A", "?", "-", "/")

# Mapping from catalogue main type to registry mutation type, with overrides for specific subtypes.
MUTATION_TYPES = {
    "SP": "SM",
    "TM": "TM",
    "IN": "RAD",
    "TG": "TG",
    "CH": "CH",
    "CG": "OTH",
    "XX": "OTH",
}
MUTATION_SUBTYPES = {
    "TM": {"GT": "GT"},
    "IN": {"CH": "CI"},
    "CH": {"TRL": "TP", "INS": "INS", "INV": "INV", "DEL": "DEL", "DUP": "DP"},
}
UNDEFINED_MUTATION = "XX"

# Strain types. A congenic mutation marks its record as congenic, overriding the strain's own type.
STRAIN_TYPES = ("MSR", "MSK", "COI", "CON", "IS")
CONGENIC_MUTATION = "CG"
CONGENIC_STRAIN = "CON"
UNKNOWN = "UN"

# Mapping from availability form to registry code: live, embryos, sperm, ovaries, stem cells.
FORMS = {"L": "LM", "E": "EM", "S": "SP", "O": "OV", "C": "ES"}
LIVE_FORM = "L"
REDERIVED_FORM = "R"
DEFAULT_STATE = "EM"

# Prefixes of public strain ids and of allele and gene accessions.
STRAIN_ID_PREFIX = "EM:"
ACCESSION_PREFIX = "MGI:"

# The fields of a registry record, in file order.
FEED_COLUMNS = (
    "strain_id",
    "designation",
    "strain_type",
    "state",
    "allele_accession",
    "allele_symbol",
    "allele_name",
    "mutation_type",
    "chromosome",
    "gene_accession",
    "gene_symbol",
    "gene_name",
)

# Export file naming (em_YYYY_MM_DD.dat) and retention period in whole days.
EXPORT_PREFIX = "em_"
EXPORT_SUFFIX = ".dat"
RETENTION_DAYS = 90

# File name pattern for genotyping protocols; the capture group is the strain key.
PROTOCOL_NAME = r"\AEM*([0-9]+)_geno\.pdf\z"

# Owners and an allele symbol excluded from linking: so many strains share them that the links would be uninformative.
EXCLUDED_OWNERS = (8, 1196, 7786, 7787, 7858, 8137, 8374, 8560, 8579, 8597, 9060)
BACKGROUND_ALLELE = "NOD"

# Maximum size of a group's comma-separated id list, and the base URL for links.
LIST_LIMIT_BYTES = 10_240
LINK_ADDRESS = "https://example.org/strains"
