"""Clinical constants and presets.

Code sets, item-id concept maps, label patterns, defaults and bounds are plain
data here so that every job can take them as parameters. The thresholds
describe the application's rules; they are not clinically validated.
"""

from __future__ import annotations

# ICD-9 codes marking sepsis, compared after removing dots and white space
# and upper-casing: septicemia, septic shock, sepsis, severe sepsis.
SEPSIS_CODES = ("038", "78552", "99591", "99592")

# Extended septicemia code list (all 038.x sub-codes plus the three above).
SEPSIS_CODES_EXTENDED = (
    "038", "0380", "0381", "0382", "0383", "0384", "03840", "03841", "03842",
    "03843", "03844", "03849", "0388", "0389", "78552", "99591", "99592",
)

# Chart item ids per vital measure.
VITAL_ITEMS = {
    "heart_rate": (211, 220045),
    "temperature": (676, 677),
    "respiratory_rate": (615, 618),
    "systolic_bp": (51, 442, 455, 6701, 220179, 220050),
    "diastolic_bp": (8368, 8440, 8441, 8555, 220180, 220051),
    "spo2": (646, 220277),
}

# Lab item ids per lab measure (an unverified preset: some ids may not name
# the measure they are mapped to).
LAB_ITEMS = {
    "sodium": (50889, 50912),
    "potassium": (50902, 50822),
    "creatinine": (50971, 50868),
    "wbc": (51221, 51133),
    "lactate": (50813, 50931),
    "platelets": (51265, 51237),
}

# Vital measures for alerting and range checks: temperature is the Celsius
# item only, so that Fahrenheit readings are not judged by Celsius bounds.
ALERT_VITAL_ITEMS = {**VITAL_ITEMS, "temperature": (676,)}

# Extra chart items: for the organ-dysfunction flags, and the pain scale of the vitals table.
MEAN_ARTERIAL_PRESSURE_ITEM = 930006
PAIN_LEVEL_ITEMS = (930007,)
GLASGOW_COMA_SCALE_ITEM = 930004
BILIRUBIN_LAB_LABEL = "Bilirubin, Total"

# Label patterns (case-insensitive substrings; every pattern of a measure must
# occur) for matching chart items to vital measures by their dictionary label.
VITAL_LABEL_PATTERNS = {
    "heart_rate": ("heart rate",),
    "temperature": ("temperature",),
    "respiratory_rate": ("respiratory rate",),
    "systolic_bp": ("blood pressure", "systolic"),
    "spo2": ("oxygen saturation",),
}

# The same for lab items.
LAB_LABEL_PATTERNS = {
    "wbc": ("white blood cell",),
    "lactate": ("lactate",),
    "creatinine": ("creatinine",),
}

# Defaults for admissions without readings in the admission training table,
# in column order.
ADMISSION_DEFAULTS = {
    "heart_rate": 80.0, "temperature": 37.0, "respiratory_rate": 18.0,
    "systolic_bp": 120.0, "spo2": 98.0, "wbc": 8.0, "lactate": 1.0,
    "creatinine": 0.9,
}

# Defaults for patients without readings in the case-control table.
CASE_CONTROL_DEFAULTS = {
    "heart_rate": 80.0, "temperature": 37.0, "respiratory_rate": 18.0,
    "systolic_bp": 120.0, "diastolic_bp": 80.0, "spo2": 96.0,
    "sodium": 140.0, "potassium": 4.0, "creatinine": 1.0, "wbc": 8.0,
    "lactate": 1.2, "platelets": 250.0,
}

# Defaults for absent measures in a scoring request.
REQUEST_DEFAULTS = {
    "age": 50.0, "heart_rate": 80.0, "temperature": 37.0,
    "respiratory_rate": 18.0, "systolic_bp": 120.0, "diastolic_bp": 80.0,
    "wbc": 8.0, "lactate": 1.5, "creatinine": 1.0, "platelets": 250.0,
    "spo2": 96.0,
}

# Numeric fields of a scoring request, in a fixed order.
REQUEST_NUMERIC_FIELDS = (
    "age", "heart_rate", "temperature", "respiratory_rate", "systolic_bp",
    "diastolic_bp", "spo2", "wbc", "lactate", "creatinine", "platelets",
)

# (low, high) normal and critical bounds; a value on a bound is inside.
NORMAL_BOUNDS = {
    "heart_rate": (60, 100), "temperature": (36, 38),
    "respiratory_rate": (12, 20), "systolic_bp": (90, 140),
    "diastolic_bp": (60, 90), "spo2": (94, 100), "wbc": (4, 11),
    "lactate": (0.5, 2), "creatinine": (0.6, 1.2), "platelets": (150, 450),
}
CRITICAL_BOUNDS = {
    "heart_rate": (40, 140), "temperature": (35, 40),
    "respiratory_rate": (8, 30), "systolic_bp": (70, 200),
    "diastolic_bp": (40, 120), "spo2": (90, 100), "wbc": (2, 30),
    "lactate": (0.5, 10), "creatinine": (0.5, 8), "platelets": (50, 1000),
}

# Scoring-request validation: required fields and inclusive ranges.
REQUIRED_REQUEST_FIELDS = ("age", "heart_rate", "temperature", "respiratory_rate")
BASIC_RANGES = {"age": (0, 120), "heart_rate": (30, 250), "temperature": (30, 45)}
STRICT_EXTRA_RANGES = {"respiratory_rate": (8, 60), "wbc": (0, 100), "lactate": (0, 20)}

# Model performance targets (met at >=).
PERFORMANCE_TARGETS = {
    "accuracy": 0.85, "precision": 0.80, "recall": 0.85, "f1": 0.82,
    "roc_auc": 0.90,
}

# Risk levels and their recommended actions.
RISK_ACTIONS = {
    "Low Risk": "Continue regular monitoring",
    "Medium Risk": "Increase monitoring frequency",
    "High Risk": "Seek immediate medical attention",
}

# Default reference date for ages at "today".
DEFAULT_AS_OF = "2136-01-01 00:00:00"

# Seed for key-hashed randomness (splits, samples, label noise).
SEED = 42
