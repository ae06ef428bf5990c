"""Customer record schema: fields, value constraints and feature groups used in modelling."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A field definition. ``header`` is the field's name in CSV headers and JSON keys."""

    header: str
    dtype: str = "string"
    allowed: tuple[str | int, ...] | None = None
    bounds: tuple[int, int] | None = None

    @property
    def name(self) -> str:
        """The field's column name."""
        return self.header.lower()


YES_NO = ("Yes", "No")
NO_INTERNET = "No internet service"

# The 21 fields of a customer record in file order, with their allowed values or inclusive bounds.
FIELDS = (
    Field("customerID"),
    Field("gender", allowed=("Male", "Female")),
    Field("SeniorCitizen", "int", allowed=(0, 1)),
    Field("Partner", allowed=YES_NO),
    Field("Dependents", allowed=YES_NO),
    Field("tenure", "int", bounds=(0, 100)),
    Field("PhoneService", allowed=YES_NO),
    Field("MultipleLines", allowed=(*YES_NO, "No phone service")),
    Field("InternetService", allowed=("DSL", "Fiber optic", "No")),
    Field("OnlineSecurity", allowed=(*YES_NO, NO_INTERNET)),
    Field("OnlineBackup", allowed=(*YES_NO, NO_INTERNET)),
    Field("DeviceProtection", allowed=(*YES_NO, NO_INTERNET)),
    Field("TechSupport", allowed=(*YES_NO, NO_INTERNET)),
    Field("StreamingTV", allowed=(*YES_NO, NO_INTERNET)),
    Field("StreamingMovies", allowed=(*YES_NO, NO_INTERNET)),
    Field("Contract", allowed=("Month-to-month", "One year", "Two year")),
    Field("PaperlessBilling", allowed=YES_NO),
    Field("PaymentMethod"),
    Field("MonthlyCharges", "double", bounds=(0, 500)),
    Field("TotalCharges", "double", bounds=(0, 10_000)),
    Field("Churn", allowed=YES_NO),
)

KEY = "customerid"
TARGET = "churn"
LABEL = "churned"
SEED = 42
MISSING_SEGMENT = "(missing)"
# Lineage columns that record the source of each row in a refreshed snapshot.
SNAPSHOT_HISTORY_COLUMNS = ("change_kind", "exported_at", "record_id")

FIELD_NAMES = tuple(field.name for field in FIELDS)
FEATURE_FIELDS = tuple(field for field in FIELDS if field.name not in (KEY, TARGET))
FEATURES = tuple(field.name for field in FEATURE_FIELDS)
NUMERIC_BOUNDS = {field.name: field.bounds for field in FIELDS if field.bounds}
NUMERICS = tuple(NUMERIC_BOUNDS)
CATEGORICALS = tuple(name for name in FEATURES if name not in NUMERICS)

ADDONS = ("onlinesecurity", "onlinebackup", "deviceprotection", "techsupport")
INTERNET_SERVICES = (*ADDONS, "streamingtv", "streamingmovies")
FEATURE_GROUPS = {
    "demographic": ("gender", "seniorcitizen", "partner", "dependents"),
    "account": (
        "tenure",
        "contract",
        "paperlessbilling",
        "paymentmethod",
        "monthlycharges",
        "totalcharges",
    ),
    "service": ("phoneservice", "multiplelines", "internetservice", *INTERNET_SERVICES),
}

FLAG_FEATURES = (
    "has_internet",
    "has_phone",
    "is_month_to_month",
    "is_electronic_check",
)
DERIVED_FEATURES = (
    "avg_monthly_charge",
    "tenure_group",
    "has_internet",
    "has_phone",
    "num_addons",
    "is_month_to_month",
    "is_electronic_check",
)
PREPARED_FEATURES = (*FEATURES, *DERIVED_FEATURES)
PREPARED_CATEGORICALS = (*CATEGORICALS, "tenure_group")
PREPARED_NUMERICS = (*NUMERICS, "avg_monthly_charge", "num_addons")
