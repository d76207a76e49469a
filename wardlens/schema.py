"""Table schemas, categorical values and the readmission model's features."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 2)


def struct(**columns: DataType) -> StructType:
    """Build a schema with all columns nullable, so that dirty rows reach validation."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MEMBERS = struct(
    member_id=TEXT,
    age=INT,
    gender=TEXT,
    region=TEXT,
    plan_type=TEXT,
    chronic_conditions_count=INT,
    risk_score_baseline=DecimalType(5, 4),
    enrollment_date=DATE,
)
CLAIMS = struct(
    claim_id=TEXT,
    member_id=TEXT,
    service_date=DATE,
    discharge_date=DATE,
    provider_id=TEXT,
    provider_name=TEXT,
    provider_specialty=TEXT,
    diagnosis_group=TEXT,
    procedure_group=TEXT,
    admission_type=TEXT,
    length_of_stay=INT,
    prior_ed_visits_6m=INT,
    medication_adherence=DecimalType(4, 3),
    followup_within_7d=INT,
    allowed_amount=MONEY,
    paid_amount=MONEY,
    readmitted_30d=INT,
)
CHANGE = struct(feed_id=BIGINT, changed_at=TIMESTAMP, change_type=TEXT)
CLAIM_FEED = StructType(CHANGE.fields + CLAIMS.fields)
FILE_LINES = struct(file_name=TEXT, line_no=BIGINT, line_text=TEXT)
SCORE_REQUESTS = struct(
    request_id=BIGINT, received_at=TIMESTAMP, endpoint=TEXT, payload=TEXT
)
RISK_MODEL = struct(term=TEXT, center=DOUBLE, spread=DOUBLE, weight=DOUBLE)
MEMBER_COVERAGE = struct(
    coverage_id=BIGINT, member_id=TEXT, plan_type=TEXT, cover_start=DATE, cover_end=DATE
)
PREDICTION = struct(risk_probability=DOUBLE, risk_bucket=TEXT, model_version=TEXT)

TABLES = {
    "members": MEMBERS,
    "claims": CLAIMS,
    "claim_feed": CLAIM_FEED,
    "member_files": FILE_LINES,
    "claim_files": FILE_LINES,
    "score_requests": SCORE_REQUESTS,
    "risk_model": RISK_MODEL,
    "member_coverage": MEMBER_COVERAGE,
}
PRIMARY_KEYS = {"members": "member_id", "claims": "claim_id"}

# The declared maximum length of each text column, in characters.
MAX_LENGTHS = {
    "member_id": 20,
    "gender": 20,
    "region": 50,
    "plan_type": 20,
    "claim_id": 20,
    "provider_id": 20,
    "provider_name": 120,
    "provider_specialty": 80,
    "diagnosis_group": 80,
    "procedure_group": 80,
    "admission_type": 20,
}

# The expected values of each categorical column.
CATEGORIES = {
    "gender": ("F", "M", "Other"),
    "region": ("Northeast", "Midwest", "South", "West"),
    "plan_type": ("Bronze", "Silver", "Gold", "Platinum"),
    "provider_specialty": (
        "Internal Medicine",
        "Cardiology",
        "Pulmonology",
        "Orthopedics",
        "Hospitalist",
        "Family Medicine",
    ),
    "diagnosis_group": (
        "Cardiology",
        "Pulmonology",
        "Orthopedics",
        "Oncology",
        "Endocrinology",
        "Nephrology",
    ),
    "procedure_group": (
        "Medication Management",
        "Lab and Diagnostics",
        "Surgery",
        "Imaging",
        "Rehabilitation",
    ),
    "admission_type": ("Emergency", "Urgent", "Elective"),
}

# The readmission model's inputs, in feature order, and its label.
NUMERIC_FEATURES = (
    "age",
    "chronic_conditions_count",
    "risk_score_baseline",
    "length_of_stay",
    "prior_ed_visits_6m",
    "medication_adherence",
    "allowed_amount",
    "paid_amount",
    "followup_within_7d",
)
CATEGORICAL_FEATURES = (
    "admission_type",
    "diagnosis_group",
    "provider_specialty",
    "plan_type",
)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
MEMBER_FEATURES = tuple(name for name in FEATURES if name in MEMBERS.names)
CLAIM_FEATURES = tuple(name for name in FEATURES if name in CLAIMS.names)
LABEL = "readmitted_30d"
