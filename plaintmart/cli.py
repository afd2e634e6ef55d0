"""The command line. The exit status is 1 when a data check is in error, so that a scheduler sees the failure."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from plaintmart.catalog import AREAS, get_named_queries, get_area_queries
from plaintmart.dashboard.panels import build_all_panels
from plaintmart.dashboard.rollup import query_rollup_panels, update_rollup
from plaintmart.dashboard.selection import (
    Selection,
    filter_mart,
    get_mart_facet_values,
    list_facet_values,
)
from plaintmart.functions.calendar import DayRange
from plaintmart.loading.landing import LandingZone
from plaintmart.loading.raw_table import GRAIN_PREFIX_LENGTHS, RawTable
from plaintmart.loading.reload import (
    load_complaints,
    compute_load_window,
    reload_days,
    get_or_create_raw_table,
)
from plaintmart.loading.replay import replay_runs
from plaintmart.models.publishing import FACT_GRAIN_DIVISORS, open_mart, run_sql
from plaintmart.models.updating import update_mart
from plaintmart.pages.digest import digest_pages, render_digest
from plaintmart.pages.search import search_pages
from plaintmart.pages.snapshot import SNAPSHOT, load_html, load_snapshot
from plaintmart.plans.refresh import (
    check_models,
    read_live_models,
    publish_models,
    refresh,
)
from plaintmart.quality.checks import ChecksFailedError
from plaintmart.session import build_session
from plaintmart.sources.inputs import read_path, stream_path
from plaintmart.sources.responses import PATH_LAYOUT, read_responses
from plaintmart.storage.table import Table, read_without_recovery
from plaintmart.storage.warehouse import Warehouse
from plaintmart.streaming.day_replacement import start_day_replacement_stream

logger = logging.getLogger("plaintmart")

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.command(options)
    except ChecksFailedError as failure:
        logger.error("%s", failure)
        return 1
    return 0


def _get_spark(options: Options) -> SparkSession:
    return build_session(options.master)


def _warehouse(options: Options) -> Warehouse:
    return Warehouse(_get_spark(options), options.warehouse)


def _read_exports(warehouse: Warehouse, options: Options) -> DataFrame:
    return (
        read_path(warehouse.spark, options.exports, "api_exports")
        if options.exports
        else LandingZone(warehouse).read()
    )


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=60)


def _init(options: Options) -> None:
    """Create a warehouse and its raw table."""
    warehouse = Warehouse(_get_spark(options), options.warehouse, options.name)
    if options.raw_complaints:
        get_or_create_raw_table(
            warehouse,
            read_path(warehouse.spark, options.raw_complaints, "raw_complaints"),
            options.grain,
        )
    else:
        RawTable(
            warehouse,
            options.grain,
            lambda: compute_load_window(options.as_of, options.as_of).first,
        )


def _land(options: Options) -> None:
    """File saved JSON responses in the landing table."""
    warehouse = _warehouse(options)
    LandingZone(warehouse).land(read_responses(warehouse.spark, options.responses))


def _refresh(options: Options) -> None:
    """Run the daily job: load, publish and check."""
    warehouse = _warehouse(options)
    run = refresh(RawTable(warehouse), _read_exports(warehouse, options), options.as_of)
    _write_or_show(run.summary(), options)
    run.checks.raise_on_error()


def _load(options: Options) -> None:
    """Reload the trailing window of the raw table."""
    warehouse = _warehouse(options)
    load_complaints(
        RawTable(warehouse), _read_exports(warehouse, options), options.as_of
    )


def _update(options: Options) -> None:
    """Load, and carry the reloaded days into the published mart with its keys unchanged."""
    warehouse = _warehouse(options)
    raw = RawTable(warehouse)
    load = load_complaints(raw, _read_exports(warehouse, options), options.as_of)
    update_mart(raw, load.days_replaced, options.as_of)


def _backfill(options: Options) -> None:
    """Reload a date range of the raw table."""
    warehouse = _warehouse(options)
    reload_days(
        RawTable(warehouse), _read_exports(warehouse, options), DayRange(*options.days)
    )


def _replay(options: Options) -> None:
    """Catch up on missed loads, run by run."""
    warehouse = _warehouse(options)
    _write_or_show(
        replay_runs(RawTable(warehouse), _read_exports(warehouse, options)).orderBy(
            "run_at"
        ),
        options,
    )


def _follow(options: Options) -> None:
    """Apply export files to the raw table as they arrive."""
    warehouse = _warehouse(options)
    exports = stream_path(warehouse.spark, options.exports, "api_exports")
    start_day_replacement_stream(
        RawTable(warehouse), exports, options.every
    ).awaitTermination()


def _delete(options: Options) -> None:
    """Remove the complaints received in a date range."""
    RawTable(_warehouse(options)).delete(DayRange(*options.days))


def _publish(options: Options) -> None:
    """Rebuild the views and the mart."""
    publish_models(RawTable(_warehouse(options)), options.as_of, options.grain)


def _check(options: Options) -> None:
    """Run the data checks on the published models."""
    warehouse = _warehouse(options)
    results = check_models(
        warehouse, read_live_models(RawTable(warehouse)), options.as_of
    )
    _write_or_show(results.rows, options)
    results.raise_on_error()


def _rollup(options: Options) -> None:
    """Bring the dashboard's rollup up to date with the raw table."""
    update_rollup(RawTable(_warehouse(options)), options.as_of)


def _options(options: Options) -> None:
    """List the values on offer for the dashboard's filters, from the published mart."""
    _write_or_show(
        list_facet_values(
            get_mart_facet_values(open_mart(_warehouse(options)))
        ).orderBy("facet", "position"),
        options,
    )


def _dashboard(options: Options) -> None:
    """Answer all dashboard panels from the published mart, or from the rollup."""
    warehouse = _warehouse(options)
    selection = Selection(
        options.categories,
        options.years,
        options.states,
        options.days and DayRange(*options.days),
    )
    if options.rollup:
        panels = query_rollup_panels(warehouse, selection)
    else:
        panels = build_all_panels(filter_mart(open_mart(warehouse), selection))
    _write_or_show(panels.orderBy("panel", "position"), options)


def _sql(options: Options) -> None:
    """Run SQL on the published mart."""
    _write_or_show(
        run_sql(open_mart(_warehouse(options)), options.query, dict(options.parameter)),
        options,
    )


def _pages(options: Options) -> None:
    """Replace the page snapshot by a scrape."""
    warehouse = _warehouse(options)
    fetches = read_path(warehouse.spark, options.fetches, "scrape_results")
    load_snapshot(Table(warehouse, SNAPSHOT), fetches, options.scraped_at)


def _convert(options: Options) -> None:
    """Replace the page snapshot by stored HTML pages, converted to Markdown."""
    warehouse = _warehouse(options)
    load_html(
        Table(warehouse, SNAPSHOT),
        read_path(warehouse.spark, options.pages, "pages"),
        options.scraped_at,
    )


def _search(options: Options) -> None:
    """Rank the pages of the snapshot for some questions."""
    found = search_pages(
        read_without_recovery(_warehouse(options), SNAPSHOT), options.questions
    )
    _write_or_show(found.orderBy("question", "position"), options)


def _digest(options: Options) -> None:
    """Print a Markdown digest of the page snapshot."""
    print(
        render_digest(
            digest_pages(read_without_recovery(_warehouse(options), SNAPSHOT))
        )
    )


def _list(_: Options) -> None:
    """List the named queries."""
    for area in AREAS:
        print(f"{area}:")
        for name, query in get_area_queries(area).items():
            print(f"  {name:29}{inspect.getdoc(query).splitlines()[0]}")


def _run(options: Options) -> None:
    """Run a named query on a data folder."""
    query = get_named_queries().get(options.query)
    if query is None:
        raise SystemExit(
            f"There is no query {options.query!r}. The command 'list' shows them all."
        )
    accepted = inspect.signature(query).parameters
    given = {"as_of": options.as_of, "location": options.warehouse}
    given = {name: value for name, value in given.items() if value is not None}
    if refused := given.keys() - accepted.keys():
        raise SystemExit(f"{options.query} takes no {' or '.join(sorted(refused))}.")
    if "strict" in accepted:
        given["strict"] = True
    try:
        _write_or_show(query(_get_spark(options), options.data_dir, **given), options)
    except ChecksFailedError as failure:
        _write_or_show(failure.report, options)
        raise


def _parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC).replace(tzinfo=None)
    day_range = {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST", "LAST"),
        "help": "both ends included",
    }

    stored, dated, loading, shown = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stored.add_argument("warehouse", help="the warehouse's location")
    dated.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=now.date(),
        help="default: today in UTC",
    )
    loading.add_argument(
        "--exports", help="Parquet exports to read in place of the landing table"
    )
    shown.add_argument("--rows", type=int, default=200, help="how many rows to print")
    shown.add_argument(
        "--output", help="write all rows as Parquet to this new folder instead"
    )

    parser = argparse.ArgumentParser(prog="plaintmart", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Options], None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        subparser.set_defaults(command=command)
        return subparser

    init = add(_init, stored, dated)
    init.add_argument("--name", help="the prefix of its namespaces in the catalog")
    init.add_argument(
        "--grain",
        choices=GRAIN_PREFIX_LENGTHS,
        default="month",
        help="how history is partitioned",
    )
    init.add_argument(
        "--raw-complaints", help="an existing raw table, in Parquet, to start from"
    )
    add(_land, stored).add_argument(
        "responses", help=f"a folder laid out as {PATH_LAYOUT}"
    )
    add(_refresh, stored, dated, loading, shown)
    add(_load, stored, dated, loading)
    add(_update, stored, dated, loading)
    add(_backfill, stored, loading).add_argument("--days", required=True, **day_range)
    add(_replay, stored, loading, shown)
    follow = add(_follow, stored)
    follow.add_argument("exports", help="a folder in which Parquet exports arrive")
    follow.add_argument(
        "--every",
        help="keep running and look again at this interval, such as '5 minutes'",
    )
    add(_delete, stored).add_argument("--days", required=True, **day_range)
    publish = add(_publish, stored, dated)
    publish.add_argument(
        "--grain",
        choices=FACT_GRAIN_DIVISORS,
        default="year",
        help="month suits a mart that is updated",
    )
    add(_check, stored, dated, shown)
    add(_rollup, stored, dated)

    add(_options, stored, shown)
    dashboard = add(_dashboard, stored, shown)
    dashboard.add_argument("--categories", nargs="+", default=())
    dashboard.add_argument("--years", nargs="+", type=int, default=())
    dashboard.add_argument("--states", nargs="+", default=())
    source = dashboard.add_mutually_exclusive_group()
    source.add_argument("--days", **day_range)
    source.add_argument(
        "--rollup", action="store_true", help="read the rollup in place of the mart"
    )
    sql = add(_sql, stored, shown)
    sql.add_argument("query", help="SQL text with :name markers")
    sql.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    timed = argparse.ArgumentParser(add_help=False)
    timed.add_argument(
        "--scraped-at",
        type=datetime.fromisoformat,
        default=now,
        help="default: now in UTC",
    )
    add(_pages, stored, timed).add_argument(
        "fetches", help="the scrape's results, in Parquet"
    )
    add(_convert, stored, timed).add_argument(
        "pages", help="the pages with their HTML, in Parquet"
    )
    add(_search, stored, shown).add_argument("questions", nargs="+")
    add(_digest, stored)

    add(_list)
    run = add(_run, shown)
    run.add_argument("query")
    run.add_argument(
        "data_dir", help="a folder that holds the input tables as NAME.parquet"
    )
    run.add_argument("--as-of", type=date.fromisoformat)
    run.add_argument(
        "--warehouse", help="where the query stores its tables; default: a new location"
    )
    return parser
