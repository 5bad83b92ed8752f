"""Clinical domain definitions and their natural keys."""

from dataclasses import dataclass

# Added to every bronze row by the loader; all other columns come from the source data.
INGESTION_METADATA_COLUMNS = ("row_id", "file_id", "ingested_at")


@dataclass(frozen=True)
class Domain:
    """A standard study dataset, such as demographics or lab results."""

    code: str
    title: str
    sequence: str | None = None

    @property
    def name(self) -> str:
        """The lowercase domain code, used in directory names and as the column name prefix."""
        return self.code.lower()

    @property
    def table(self) -> str:
        """The name of the domain's bronze table."""
        return f"raw_{self.name}"

    @property
    def natural_key(self) -> list[str]:
        """The columns that identify a record across all its versions."""
        return ["usubjid", self.sequence] if self.sequence else ["usubjid"]

    def column(self, suffix: str) -> str:
        """Return the domain-prefixed column name, e.g. ``lbstresn`` for ``stresn`` in LB."""
        return self.name + suffix


DM = Domain("DM", "Demographics")
AE = Domain("AE", "Adverse Events", "aeseq")
VS = Domain("VS", "Vital Signs", "vsseq")
LB = Domain("LB", "Lab Results", "lbseq")
CM = Domain("CM", "Concomitant Medications", "cmseq")

CORE_DOMAINS = (DM, AE, VS, LB)
MEASUREMENT_DOMAINS = (VS, LB)
ALL_DOMAINS = (*CORE_DOMAINS, CM)


def get_core_domain(code: str) -> Domain:
    """Look up a core domain by case-insensitive code; raise ``ValueError`` if it is unknown."""
    for domain in CORE_DOMAINS:
        if domain.code == code.upper():
            return domain
    valid_codes = ", ".join(domain.code for domain in CORE_DOMAINS)
    raise ValueError(f"Unknown domain {code!r}; expected one of {valid_codes}")
