"""Controlled terminology, visit names and clinical ranges shared by all jobs."""

# Randomised treatment arms in order of dose, with their short codes.
PLACEBO = "PLACEBO"
LOW_DOSE = "TREATMENT_LOW"
HIGH_DOSE = "TREATMENT_HIGH"
ARM_CODES = {PLACEBO: "PBO", LOW_DOSE: "TRT_L", HIGH_DOSE: "TRT_H"}
DOSE_LEVELS = {PLACEBO: 0, LOW_DOSE: 1, HIGH_DOSE: 2}

# Code lists for the standard domains. Severities are listed in ascending order.
SEXES = ("M", "F", "U", "UNDIFFERENTIATED")
ANALYSED_SEXES = ("M", "F", "U")
RACES = (
    "WHITE",
    "BLACK OR AFRICAN AMERICAN",
    "ASIAN",
    "AMERICAN INDIAN OR ALASKA NATIVE",
    "NATIVE HAWAIIAN OR OTHER PACIFIC ISLANDER",
    "MULTIPLE",
    "OTHER",
    "UNKNOWN",
)
SEVERITIES = ("MILD", "MODERATE", "SEVERE")
YES_NO = ("Y", "N")
RELATIONSHIPS = (
    "NOT RELATED",
    "UNLIKELY RELATED",
    "POSSIBLY RELATED",
    "PROBABLY RELATED",
    "DEFINITELY RELATED",
)
VITAL_FLAGS = ("LOW", "NORMAL", "HIGH")
LAB_FLAGS = ("LOW", "NORMAL", "HIGH", "ABNORMAL")
OUT_OF_RANGE_FLAGS = ("LOW", "HIGH")

# Code list for each controlled column, by domain.
CODE_LISTS = {
    "DM": {"sex": SEXES, "race": RACES},
    "AE": {"aesev": SEVERITIES, "aeser": YES_NO, "aerel": RELATIONSHIPS},
    "VS": {"vsnrind": VITAL_FLAGS},
    "LB": {"lbnrind": LAB_FLAGS},
}

# Visits that analyses refer to by name.
SCREENING = "SCREENING"
BASELINE = "BASELINE"
END_OF_TREATMENT = "END OF TREATMENT"
MAIN_VISITS = (SCREENING, BASELINE, "WEEK 4", "WEEK 8", "WEEK 12", "WEEK 16")

# Inclusive plausibility limits: age in years, vital signs in standard units.
AGE_LIMITS = (0, 120)
PHYSIOLOGICAL_LIMITS = {"HR": (20, 250), "SYSBP": (50, 250), "TEMP": (30, 45)}

# Inclusive normal range of each test in its standard unit, by domain.
NORMAL_RANGES = {
    "VS": {
        "HR": (60, 100),
        "SYSBP": (90, 140),
        "DIABP": (60, 90),
        "TEMP": (36.1, 37.2),
        "RESP": (12, 20),
        "WEIGHT": (50, 120),
        "HEIGHT": (150, 195),
    },
    "LB": {
        "ALT": (7, 56),
        "AST": (10, 40),
        "CREAT": (0.7, 1.3),
        "GLUC": (70, 100),
        "HGB": (12, 17.5),
        "WBC": (4.5, 11),
        "PLT": (150, 400),
        "SODIUM": (136, 145),
        "POTASSIUM": (3.5, 5),
        "CHOL": (0, 200),
    },
}
