"""Specs of all 48 warehouse tables, by domain."""

from carelake.tables import (
    claims,
    clinical,
    genomics,
    measures,
    members,
    oncology,
    providers,
    tracking,
)

ALL_TABLES = {
    spec.name: spec
    for module in (members, providers, claims, clinical, oncology, genomics, measures, tracking)
    for spec in module.TABLES
}

# The eleven extracts the warehouse receives today, in load order.
EXTRACTS = (
    "fact_medical_claims",
    "claim_diagnosis",
    "fact_pharmacy_claims",
    "beneficiary_details",
    "provider",
    "encounter_details",
    "measure_high_bp_code",
    "measure_health_tracker_hba1c_code",
    "episodes",
    "dim_dx_group",
    "data_lake_load_incremental_status",
)

# Smaller extracts that arrive besides.
FURTHER_EXTRACTS = ("patient_account", "encounter_medication", "referrals", "cancer_staging", "ecog_score")


def get_spec(name: str):
    try:
        return ALL_TABLES[name]
    except KeyError:
        raise KeyError(f"no table spec named {name!r}") from None
