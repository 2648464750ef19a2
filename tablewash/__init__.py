"""Rule-driven cleaning, auditing and profiling of large tables on Spark."""

from tablewash.plans.cleaning import Cleaning, audit, clean
from tablewash.plans.jobs import run_job
from tablewash.plans.report import CleaningReport
from tablewash.rules import JobConfig, RuleError, Rules
from tablewash.sources.csv import read_csv, write_csv
from tablewash.sources.parquet import write_parquet
from tablewash.sources.rule_file import read_rule_file

__all__ = [
    "Cleaning",
    "CleaningReport",
    "JobConfig",
    "RuleError",
    "Rules",
    "audit",
    "clean",
    "read_csv",
    "read_rule_file",
    "run_job",
    "write_csv",
    "write_parquet",
]
