"""Command-line interface: ``python -m quarterbook JOB ...``, with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame

from quarterbook.errors import MissingInputError
from quarterbook.plans.ingest import collection, file_reports, incremental, landing
from quarterbook.plans.insights import companies, modelling
from quarterbook.plans.quality import accounting, audits
from quarterbook.plans.reports import dashboard, market, trends
from quarterbook.plans.serving import directory, exports, requests
from quarterbook.plans.warehouse import derived, loading, merging, pipeline
from quarterbook.session import build_session
from quarterbook.streaming import files, ledger

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    collection.extract_listing_links,
    collection.pick_registry_link,
    collection.plan_archive_downloads,
    collection.plan_redownloads,
    landing.read_archive_lines,
    landing.consolidate_archives,
    landing.load_registry_files,
    incremental.ingest_new_archives,
    file_reports.archive_ingest_report,
    file_reports.ledger_header_drift,
    file_reports.duplicate_archives,
    file_reports.registry_file_report,
    loading.enrich_expenses,
    loading.consolidate_ledger_lines,
    loading.summarize_by_name_state,
    loading.publish_warehouse,
    pipeline.archives_to_warehouse,
    merging.reload_recent_quarters,
    merging.merge_restated_statements,
    merging.upsert_insurers,
    merging.backfill_unknown_insurers,
    derived.keep_recent_quarters,
    derived.current_ledger,
    derived.registry_history,
    derived.registry_changes,
    directory.search_insurers,
    directory.search_page,
    directory.lookup_insurer,
    directory.expense_history,
    directory.page_insurer_directory,
    requests.answer_searches,
    requests.answer_lookups,
    requests.answer_histories,
    requests.recoverable_lookups,
    exports.export_and_reload_extract,
    exports.export_insurer_profiles,
    exports.export_search_pages,
    dashboard.dashboard_statistics,
    dashboard.top_lines_latest_quarter,
    dashboard.top_lines_overall,
    dashboard.top_names_by_mean,
    dashboard.latest_year_by_state,
    dashboard.approx_amount_quantiles,
    dashboard.expense_cube,
    trends.quarter_flows,
    trends.year_over_year_growth,
    trends.filing_gaps,
    trends.above_average_insurers,
    trends.peer_outliers,
    market.top_insurers_per_state,
    market.market_concentration,
    market.cumulative_spending_share,
    market.namesake_report,
    market.name_state_statistics,
    market.state_totals_as_of,
    audits.amount_format_audit,
    audits.rescue_misread_amounts,
    audits.keyword_filter_audit,
    audits.missed_expenses,
    audits.registry_fanout_report,
    audits.registry_coverage,
    audits.reconcile_stages,
    audits.warehouse_integrity,
    audits.key_spelling_audit,
    audits.validate_tax_ids,
    audits.shared_tax_ids,
    audits.quarantine_ledger_lines,
    audits.repair_garbled_names,
    accounting.leaf_expense_totals,
    accounting.parent_account_check,
    accounting.balance_continuity_check,
    accounting.restatement_differences,
    accounting.quarter_revision_history,
    accounting.claims_ratio,
    accounting.approx_distinct_filers,
    accounting.filing_timeliness,
    companies.corporate_groups,
    companies.similar_insurer_names,
    modelling.forecast_quarter_totals,
    modelling.predict_missing_modality,
    modelling.cluster_spending_profiles,
    modelling.score_unusual_statements,
    files.stream_consolidate_archives,
    files.stream_registry_upsert,
    ledger.stream_late_arrivals,
    ledger.stream_current_statements,
    ledger.stream_state_totals,
    ledger.stream_distinct_lines,
)

_DEFAULT_HELP = "default: %(default)s"


def _add_job_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as an option if it has a default or is a date, else as a positional."""
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    option = "--" + parameter.name.replace("_", "-")
    if arg_type is date:
        parser.add_argument(
            option, type=date.fromisoformat, default=date.today(), help=_DEFAULT_HELP
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option, type=arg_type, default=parameter.default, help=_DEFAULT_HELP
        )


def build_parser(jobs: Sequence[Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its signature and docstring."""
    parser = argparse.ArgumentParser(prog="quarterbook")
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            job.__name__, help=summary, description=description
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_job_argument(command, parameter)
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help=_DEFAULT_HELP
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> None:
    """Run one job, then show the first rows or write the full result as Parquet."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job, output_path, num_rows = (
        arguments.pop(name) for name in ("job", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quarterbook").setLevel(logging.INFO)
    try:
        result = job(build_session(f"quarterbook {job.__name__}"), **arguments)
    except (MissingInputError, ValueError) as exc:
        raise SystemExit(f"{job.__name__}: {exc}") from exc
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)
