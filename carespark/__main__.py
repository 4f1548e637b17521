"""Run one job over a data folder and write its result as Parquet.

    python -m carespark <job> <data_dir> <output_dir>
    python -m carespark --list

The output folder must not exist yet.  The session comes from the
environment (``spark-submit`` settings, or a local session when run plainly).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from carespark.plans import bundles, cohorts, extensions, ingest, observations, patients, questionnaires, records, risk, studies, terminology_sql, view_refresh

# Batch jobs by name; streaming jobs take a source folder and are run from Python.
JOBS = {
    "covid_view": risk.covid_view,
    "covid_view_sql": risk.covid_view_sql,
    "risk_scores": risk.risk_scores,
    "risk_by_area": risk.risk_by_area,
    "area_risk_summary": risk.area_risk_summary,
    "vaccination_by_risk_score": risk.vaccination_by_risk_score,
    "heart_conditions": cohorts.heart_conditions,
    "kidney_conditions": cohorts.kidney_conditions,
    "covid_immunizations": cohorts.covid_immunizations,
    "immunization_member_flags": cohorts.immunization_member_flags,
    "distinct_condition_subjects": cohorts.distinct_condition_subjects,
    "heart_disease_cohort": cohorts.heart_disease_cohort,
    "conditions_subsuming": cohorts.conditions_subsuming,
    "valueset_expand": cohorts.valueset_expand,
    "unknown_condition_codes": cohorts.unknown_condition_codes,
    "condition_prevalence_by_branch": cohorts.condition_prevalence_by_branch,
    "condition_onset_by_year": cohorts.condition_onset_by_year,
    "concept_closure": cohorts.concept_closure_query,
    "concept_descendant_counts": cohorts.concept_descendant_counts,
    "closure_cycles": cohorts.closure_cycles,
    "terminology_flags": terminology_sql.sql_terminology_functions,
    "bmi_observations": observations.bmi_observations,
    "observation_canonical_quantities": observations.observation_canonical_quantities,
    "heavy_weight_observations": observations.heavy_weight_observations,
    "observation_unit_audit": observations.observation_unit_audit,
    "approx_bmi_quantiles": observations.approx_bmi_quantiles,
    "latest_bmi_per_patient": observations.latest_bmi_per_patient,
    "patient_postal_codes": patients.patient_postal_codes,
    "patients_by_country": patients.patients_by_country,
    "patients_by_gender": patients.patients_by_gender,
    "resource_counts": patients.resource_counts,
    "patient_condition_codes": patients.patient_condition_codes,
    "orphan_references": patients.orphan_references,
    "top_observed_patients": patients.top_observed_patients,
    "approx_patients_by_area": patients.approx_patients_by_area,
    "responses_with_patient": patients.responses_with_patient,
    "responses_by_questionnaire": patients.responses_by_questionnaire,
    "questionnaire_outline": questionnaires.questionnaire_outline,
    "questionnaire_outline_text": questionnaires.questionnaire_outline_text,
    "response_answers_all": questionnaires.response_answers_all,
    "response_items_level1": questionnaires.response_items_level1,
    "questionnaire_depth_overflow": questionnaires.questionnaire_depth_overflow,
    "unanswered_questions": questionnaires.unanswered_questions,
    "multi_answer_questions": questionnaires.multi_answer_questions,
    "smoker_by_gender": questionnaires.smoker_by_gender,
    "patient_extensions": extensions.patient_extensions,
    "patient_extensions_sql": extensions.patient_extensions_sql,
    "ndjson_encode": ingest.ndjson_encode,
    "ndjson_quarantine": ingest.ndjson_quarantine,
    "export_select": ingest.export_select,
    "duplicate_resource_lines": ingest.duplicate_resource_lines,
    "manifest_reconcile": ingest.manifest_reconcile,
    "resource_merge": ingest.resource_merge,
    "covid_view_etl": ingest.covid_view_etl,
    "bundle_encode": bundles.bundle_encode,
    "bundle_observation_values": bundles.bundle_observation_values,
    "late_bundle_files": bundles.late_bundle_files,
    "bmi_from_measurements": observations.bmi_from_measurements,
    "response_form_check": questionnaires.response_form_check,
    "matched_controls": studies.matched_controls,
    "deidentified_risk_view": studies.deidentified_risk_view,
    "patient_record_bundles": records.patient_record_bundles,
    "risk_view_refresh": view_refresh.risk_view_refresh,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m carespark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding one Parquet table per name")
    parser.add_argument("output_dir", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.data_dir and args.output_dir):
        parser.error("job, data_dir and output_dir are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"carespark-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
