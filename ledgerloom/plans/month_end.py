"""Month-end close pipeline, from loading the extracts to reimporting the exported trial balance."""

from datetime import date

from ledgerloom.functions.accounts import DEFAULT_CONVENTIONS, Conventions
from ledgerloom.periods import Period
from ledgerloom.plans import exchange, marts
from ledgerloom.plans.load import LoadOptions, load_detail_layer
from ledgerloom.sources.extracts import get_extract_filename
from ledgerloom.sources.filesystem import Location
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import DETAIL_TABLES, FORM_101


def close_month(
    warehouse: Warehouse,
    extract_folder: str,
    run_date: date,
    export_file: str | None = None,
    options: LoadOptions = LoadOptions(),
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> None:
    """Load extracts, populate the marts for the month before `run_date`, then export and reimport the report.

    A failed step aborts the run. A rerun resumes at the first incomplete step, or starts over if
    the extracts, settings or loaded tables have changed. Opening balances are seeded from the
    snapshot, unless an earlier close already carried the balances forward to the opening day.
    """
    period = Period.month_before(run_date)
    export_file = export_file or f"{warehouse.location}/exports/{FORM_101.name}.csv"
    first, last = period.first, period.last
    steps = {
        "load": lambda: load_detail_layer(warehouse, extract_folder, options=options),
        "seed": lambda: marts.seed_balances(warehouse, period.eve, conventions),
        "turnover": lambda: marts.fill_turnover(warehouse, first, last, conventions),
        "balance": lambda: marts.fill_balances(
            warehouse, first, last, conventions=conventions
        ),
        "report": lambda: marts.fill_form_101(
            warehouse, run_date, conventions=conventions
        ),
        "export": lambda: exchange.export_table(
            warehouse, FORM_101.full_name, export_file
        ),
        "import": lambda: exchange.import_files(
            warehouse, export_file, replace_all=True, verbatim_text=True
        ),
    }
    if period.eve in marts.get_carried_forward_days(warehouse):
        del steps["seed"]

    progress_key = f"close {run_date}"
    folder = Location(warehouse.spark, extract_folder)
    extract_fingerprints = [
        (folder / get_extract_filename(table)).fingerprint() for table in DETAIL_TABLES
    ]

    def fingerprint_inputs() -> list[str]:
        return [
            *extract_fingerprints,
            f"{options} {conventions}",
            warehouse.version(*DETAIL_TABLES),
        ]

    progress = warehouse.progress(progress_key)
    completed_steps = (
        progress["done"]
        if progress and progress["inputs"] == fingerprint_inputs()
        else []
    )
    for name, step in steps.items():
        if name not in completed_steps:
            step()
            completed_steps.append(name)
            with warehouse.change() as change:
                change.record_progress(
                    progress_key,
                    {"inputs": fingerprint_inputs(), "done": completed_steps},
                )
    with warehouse.change() as change:
        change.record_progress(progress_key, None)
