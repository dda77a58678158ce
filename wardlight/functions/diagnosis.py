"""Mapping of ICD-9 diagnosis codes to disease groups."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardlight.fields import UNKNOWN
from wardlight.functions.literals import literal
from wardlight.sources.tables import collect_bounded

# ICD-9 chapters and their inclusive code ranges.
ICD9_CHAPTERS = (
    ("infections", 1, 139),
    ("neoplasms", 140, 239),
    ("endocrine", 240, 279),
    ("blood", 280, 289),
    ("mental", 290, 319),
    ("nervous", 320, 359),
    ("sense", 360, 389),
    ("circulatory", 390, 459),
    ("respiratory", 460, 519),
    ("digestive", 520, 579),
    ("genitourinary", 580, 629),
    ("pregnancy", 630, 679),
    ("skin", 680, 709),
    ("musculoskeletal", 710, 739),
    ("congenital", 740, 759),
    ("perinatal", 760, 779),
    ("ill-defined", 780, 799),
    ("injury", 800, 999),
)

# Caps the size of the lookup array, which has one entry per code number. ICD-9 only needs three digits.
MAX_CODE = 99_999

_NUMERIC_CODE_PATTERN = r"^[1-9][0-9]{0,8}+(?![^.])"


@dataclass(frozen=True)
class DiagnosisGroups:
    """Ascending, non-overlapping code ranges as ``(group, low, high)``, with inclusive bounds."""

    ranges: tuple[tuple[str, int, int], ...] = ICD9_CHAPTERS

    def __post_init__(self) -> None:
        prev_high = 0
        for group, low, high in self.ranges:
            if not prev_high < low <= high <= MAX_CODE:
                raise ValueError(
                    f"the codes of {group!r} overlap others or lie outside 1 to {MAX_CODE}"
                )
            prev_high = high

    @classmethod
    def from_table(cls, ranges_df: DataFrame) -> "DiagnosisGroups":
        """Load ranges from a table with columns ``diagnosis_group``, ``low_code`` and ``high_code``."""
        selected_df = ranges_df.select("diagnosis_group", "low_code", "high_code")
        rows = collect_bounded(selected_df, MAX_CODE, "diagnosis ranges")
        return cls(
            tuple(tuple(row) for row in sorted(rows, key=lambda row: row.low_code))
        )

    def of(self, code_col: str) -> str:
        """Return a SQL expression that maps a column of raw codes to diagnosis groups.

        V and E codes map to fixed groups. Other codes are looked up by the number before the dot,
        which must be plain digits without a leading zero. The mapping is not idempotent: a second
        pass would treat the group ``endocrine`` as an E code.
        """
        group_expr = f"try_element_at({self._groups_by_number()}, int(substring_index({code_col}, '.', 1)))"
        return f"""CASE
            WHEN {code_col} RLIKE r'{_NUMERIC_CODE_PATTERN}' THEN coalesce({group_expr}, '{UNKNOWN}')
            WHEN substring({code_col}, 1, 1) IN ('V', 'v') THEN 'supplemental'
            WHEN substring({code_col}, 1, 1) IN ('E', 'e') THEN 'injury'
            ELSE '{UNKNOWN}'
        END"""

    def _groups_by_number(self) -> str:
        """Build a constant lookup array whose n-th element is the group for code number n."""
        segments = ["CAST(array() AS array<string>)"]
        prev_high = 0
        for group, low, high in self.ranges:
            if low > prev_high + 1:
                segments.append(f"array_repeat('{UNKNOWN}', {low - prev_high - 1})")
            segments.append(f"array_repeat({literal(group)}, {high - low + 1})")
            prev_high = high
        return f"concat({', '.join(segments)})"
