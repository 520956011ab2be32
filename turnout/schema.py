"""Column names and types of the tables that the jobs read and write."""

from typing import NamedTuple


class SourceField(NamedTuple):
    name: str
    header: str
    type: str


# The fields of a clinic's export in their fixed order: column name, CSV header name, Spark type.
SOURCE_FIELDS = (
    SourceField("patient_id", "PatientId", "bigint"),
    SourceField("appointment_id", "AppointmentID", "bigint"),
    SourceField("gender", "Gender", "string"),
    SourceField("scheduled_day", "ScheduledDay", "string"),
    SourceField("appointment_day", "AppointmentDay", "string"),
    SourceField("age", "Age", "int"),
    SourceField("neighbourhood", "Neighbourhood", "string"),
    SourceField("scholarship", "Scholarship", "int"),
    SourceField("hipertension", "Hipertension", "int"),
    SourceField("diabetes", "Diabetes", "int"),
    SourceField("alcoholism", "Alcoholism", "int"),
    SourceField("handcap", "Handcap", "int"),
    SourceField("sms_received", "SMS_received", "int"),
    SourceField("no_show", "No-show", "string"),
)
SOURCE_COLUMNS = tuple(field.name for field in SOURCE_FIELDS)

# Flags for a welfare grant, four health conditions and an SMS reminder. Spelling matches the export.
FLAG_COLUMNS = (
    "scholarship",
    "hipertension",
    "diabetes",
    "alcoholism",
    "handcap",
    "sms_received",
)
# Model input columns, in feature vector order.
FEATURES = ("age", *FLAG_COLUMNS, "wait_days", "gender_encoded", "appointment_weekday")

# Columns retained after cleaning. Patient ID, neighbourhood and raw timestamps are dropped for privacy.
CLEANED_COLUMNS = ("appointment_id", *FEATURES, "label")

# Ages outside this inclusive range are treated as data entry errors.
MIN_AGE, MAX_AGE = 0, 115
# Outcome and gender values used in the export.
MISSED, ATTENDED = "Yes", "No"
FEMALE, MALE = "F", "M"

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTED = "gbt"
# Ordered by increasing complexity; ties go to the simpler model.
MODEL_NAMES = (LOGISTIC, FOREST, BOOSTED)
