"""Classification rules as data: patterns, labels and category orders.

Every rule table is an ordered list of ``(pattern, label)`` pairs; the first
pattern that matches wins.  Patterns are unanchored searches that ignore case and
use Unicode word boundaries.  The values below define the default vendor profile
(the AMD cohort); a different profile is a different set of these constants
passed to the functions in ``rankline.functions.classify``.
"""

from __future__ import annotations

# Cell texts that count as missing once trimmed (in addition to null, empty and
# white space only).  These are the usual spreadsheet and pandas null tokens.
MISSING_TOKENS = (
    "None", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", "#N/A N/A",
)

# Cohort rule on the processor generation: the whole word AMD.
AMD_WORD = r"\bAMD\b"
# Any AMD processor or accelerator family name.
AMD_ANY = r"\b(AMD|EPYC|Opteron|Athlon|Zen-\d|MI\d{3})\b"
# AMD accelerators (Instinct and MIxxx parts).
AMD_GPU = r"\b(Instinct|MI\d{2,4}\w*)\b"
# Lower-case words of which every match of a pattern holds at least one, for patterns sought in long texts.
WORDS = {AMD_GPU: ("mi", "instinct")}
# Accelerator vendor tests.
NVIDIA_ACC = r"\bnvidia\b"
INTEL_ACC = r"\bintel\s+(data\s+center\s+gpu|xeon\s+max|ponte\s+vecchio|max\s+\d|gpu\s+max)\b"
# Processor vendor tests.
NVIDIA_CPU = r"\b(NVIDIA|Grace)\b"
INTEL_CPU = (r"\b(Intel|Xeon|Pentium|Itanium|Phi|Sapphire Rapids|Cascade Lake|Skylake"
             r"|Ice Lake|Cooper Lake)\b")
ARM_CPU = r"\b(ARM|Neoverse|A64FX|Ampere|ThunderX|Graviton|ARMv\d)\b"

# A text that Python's float() would accept once commas are removed: a decimal
# number with optional sign, underscores between digits, fraction and exponent,
# or inf / infinity / nan.  Such accelerator cells hold core counts, not names.
_DIGITS = r"\d(?:_?\d)*"
NUMERIC_TEXT = (r"^[+-]?(?:(?:" + _DIGITS + r"(?:\.(?:" + _DIGITS + r")?)?|\." + _DIGITS + r")"
                r"(?:[eE][+-]?" + _DIGITS + r")?|(?i:inf|infinity|nan))$")
# A plain decimal number, as accepted for build years and ranks.
DECIMAL_TEXT = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"

# Accelerator vendor rules, after the missing and numeric tests (label 'none').
ACCELERATOR_VENDOR_RULES = (
    (NVIDIA_ACC, "NVIDIA"),
    (INTEL_ACC, "Intel"),
    (AMD_GPU, "AMD"),
)
ACCELERATOR_VENDOR_OTHER = "other"
ACCELERATOR_VENDOR_NONE = "none"
# Order of the accelerator vendors in dense counts and reports.
ACCELERATOR_VENDORS = ("NVIDIA", "AMD", "Intel", "none", "other")
# Vendors that make up the accelerated total of a share, in stacking order.
ACCELERATED_VENDORS = ("NVIDIA", "AMD", "Intel", "other")
# GPU-market vendors (accelerator vendor with none dropped and other as Other).
GPU_VENDORS = ("AMD", "Intel", "NVIDIA", "Other")

# Processor vendor rules; anything else is 'Other'.
CPU_VENDOR_RULES = (
    (AMD_ANY, "AMD"),
    (NVIDIA_CPU, "NVIDIA"),
    (INTEL_CPU, "Intel"),
    (ARM_CPU, "ARM"),
)
CPU_VENDOR_OTHER = "Other"
CPU_VENDORS = ("AMD", "Intel", "NVIDIA", "ARM", "Other")

# NVIDIA accelerator model families; anything else is the last label.
NVIDIA_FAMILY_RULES = (
    (r"\bG?B200\b", "B200"),
    (r"\bG?H200\b", "H200"),
    (r"\bH100\b", "H100"),
)
NVIDIA_OLDER = "Ampere and older"
# Details of the older NVIDIA family, in match order.
NVIDIA_OLDER_DETAIL_RULES = (
    (r"A100", "A100 variants"),
    (r"VOLTA|GV100", "Volta GV100"),
    (r"V100", "Tesla V100"),
    (r"GP100", "Tesla GP100"),
    (r"P100", "Tesla P100"),
    (r"\bA40\b", "A40"),
)
NVIDIA_OLDER_OTHER = "Other Ampere and older"
# AMD accelerator model families.
AMD_FAMILY_RULES = (
    (r"\bMI355", "MI355X"),
    (r"\bMI300X\b", "MI300X"),
    (r"\bMI300A\b", "MI300A"),
    (r"\bMI2\d{2}", "MI200 series"),
)
AMD_FAMILY_OTHER = "Other AMD"
# Intel accelerator model families.
INTEL_FAMILY_RULES = (
    (r"MAX ?1550", "Data Center GPU Max 1550"),
    (r"MAX", "Data Center GPU Max"),
)
INTEL_FAMILY_OTHER = "Other Intel"

# Display order of the model breakdown (not the match order).
BREAKDOWN_VENDORS = ("NVIDIA", "AMD", "Intel", "other", "none")
BREAKDOWN_FAMILIES = {
    "NVIDIA": ("B200", "H200", "H100", NVIDIA_OLDER),
    "AMD": ("MI355X", "MI300X", "MI300A", "MI200 series"),
    "Intel": ("Data Center GPU Max", "Data Center GPU Max 1550"),
}
BREAKDOWN_DETAILS = ("A100 variants", "Tesla V100", "Volta GV100", "Tesla P100", "Tesla GP100", "A40")

# Manufacturer alias rules; with no match the trimmed text is kept.
MANUFACTURER_RULES = (
    (r"asustek|\basus\b", "ASUSTeK"),
    (r"\bnvidia\b", "NVIDIA"),
    (r"\bhpe\b|hewlett\s*packard|hp\s*enterprise|\bcray\b", "HPE"),
    (r"\bdell\b", "Dell"),
    (r"\blenovo\b", "Lenovo"),
    (r"\bibm\b", "IBM"),
    (r"\bfujitsu\b", "Fujitsu"),
    (r"\bsugon\b|dawning", "Sugon"),
    (r"\binspur\b", "Inspur"),
    (r"\batos\b|\bbull\b", "Atos"),
    (r"\bintel\b", "Intel"),
    (r"\bamd\b", "AMD"),
)
UNKNOWN = "Unknown"

# Interconnect family names (normalised) that fold into 'Ethernet'.
ETHERNET_NAMES = ("ethernet", "gigabit ethernet")
ETHERNET = "Ethernet"

# Default segments for category counts.
DEFAULT_SEGMENTS = ("Research", "Academic", "Industry", "Government", "Vendor", "Others")

# Default build-year window: the span of years ending at the reference year.
DEFAULT_REFERENCE_YEAR = 2026
DEFAULT_SPAN = 6

# Default workbook link on a stored download page.
DEFAULT_LINK_PATTERN = r'href="([^"]+/download/[^"]+\.xlsx)"'
