"""The detail tables and everything derived from them, as lazy DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import cached_property
from typing import Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.accounts import DEFAULT_CONVENTIONS, Conventions
from ledgerloom.functions.literals import date_literal
from ledgerloom.marts import balances, dimensions
from ledgerloom.marts.form_101 import form_101
from ledgerloom.marts.turnover import (
    SIDES,
    compute_account_turnover,
    converted,
    sum_daily_amounts,
    to_leg_amounts,
    filter_nonzero_turnover,
    aggregate_and_convert,
    preaggregate_hot_accounts,
    with_leg_values,
)
from ledgerloom.operators.frames import (
    collect_distinct_days,
    should_use_hash_join,
    union_all,
)
from ledgerloom.operators.versions import END, point_in_time_join
from ledgerloom.periods import Period, get_month_starts
from ledgerloom.sources.scratch import Staged
from ledgerloom.tables import (
    ACCOUNTS,
    BALANCES,
    CHART,
    CURRENCIES,
    POSTINGS,
    RATES,
    SNAPSHOTS,
    TURNOVER,
    Table,
)


class TableSource(Protocol):
    """Table reader interface implemented by `Warehouse` and `TableFolder`."""

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame: ...


class Books:
    """The ledger for a period, computed from the detail tables without persisting anything.

    Without a period it covers every booking date, and provides turnover but no balances. `rates`
    overrides the stored exchange-rate table for what-if analysis.
    """

    def __init__(
        self,
        source: TableSource,
        period: Period | None = None,
        conventions: Conventions = DEFAULT_CONVENTIONS,
        rates: DataFrame | None = None,
    ):
        self.source = source
        self.period = period
        self.conventions = conventions
        self._rates = rates

    @cached_property
    def postings(self) -> DataFrame:
        """The period's postings, or all postings if no period is set."""
        return self.source.read(POSTINGS, self.period and self.period.days())

    @cached_property
    def accounts(self) -> DataFrame:
        """All account versions, with ledger code, currency class and sign."""
        return dimensions.enrich_accounts(self.source.read(ACCOUNTS), self.conventions)

    @cached_property
    def rates(self) -> DataFrame:
        """All exchange-rate versions."""
        return self._with_ends(
            self.source.read(RATES) if self._rates is None else self._rates, END
        )

    @cached_property
    def currencies(self) -> DataFrame:
        """All currency versions."""
        return self._with_ends(self.source.read(CURRENCIES), END)

    @cached_property
    def chart(self) -> DataFrame:
        """All versions in the chart of accounts."""
        return self._with_ends(self.source.read(CHART), "end_date")

    @cached_property
    def months(self) -> list[date]:
        """The period's months or, with no period, all months with postings (a one-column scan)."""
        if self.period:
            return get_month_starts(self.period.days())
        return collect_distinct_days(self.postings, "trunc(oper_date, 'month')")

    @cached_property
    def account_spans(self) -> DataFrame:
        """Each account's validity spans and attributes within `months`."""
        return dimensions.account_spans(self.accounts, self.months)

    @cached_property
    def daily_rates(self) -> DataFrame:
        """The stored exchange rate per currency and day in `months`, where one exists."""
        return dimensions.daily_rates(self.rates, self.months)

    @cached_property
    def turnover(self) -> DataFrame:
        """The turnover mart's rows, with each day's account attributes and rate."""
        amounts = to_leg_amounts(self.postings)
        return compute_account_turnover(amounts, self.account_spans, self.daily_rates)

    @cached_property
    def opening_balances(self) -> DataFrame:
        """Balance rows derived from the snapshot of the day before the period."""
        opening_day = self.period.eve
        rates = dimensions.daily_rates(self.rates, get_month_starts([opening_day]))
        return balances.opening_balances(
            self.source.read(SNAPSHOTS, [opening_day]), self.accounts, rates
        )

    @cached_property
    def balance_spans(self) -> DataFrame:
        """The period's balances, with the account attributes of each span."""
        return balances.balance_spans(
            self.opening_balances, self.turnover, self.account_spans, self.period
        )

    @cached_property
    def balance_spans_from_eve(self) -> DataFrame:
        """`balance_spans` unioned with the opening balances, which have no account attributes."""
        return union_all([self.balance_spans, balances.as_spans(self.opening_balances)])

    def turnover_of(
        self, amounts: DataFrame, days: Collection[date], tasks: int | None = None
    ) -> DataFrame:
        """Compute turnover from caller-supplied leg amounts, which must all fall on `days`.

        For large inputs, set `tasks` so that the legs are shuffled once instead of twice.
        """
        if tasks:
            return filter_nonzero_turnover(
                self.summed(preaggregate_hot_accounts(amounts), days, tasks)
            )
        return self.converted(filter_nonzero_turnover(sum_daily_amounts(amounts)), days)

    def summed(
        self, amounts: DataFrame, days: Collection[date], tasks: int
    ) -> DataFrame:
        """Aggregate amounts on `days` into turnover, keeping zero sums. Assumes no account skew."""
        return aggregate_and_convert(amounts, *self._spans_and_rates(days), tasks)

    def converted(self, daily_sums: DataFrame, days: Collection[date]) -> DataFrame:
        """Convert daily sums, which must all fall on `days`, to turnover rows. Keeps zero sums."""
        return converted(daily_sums, *self._spans_and_rates(days))

    def staging(self, *property_names: str) -> Self:
        """Eagerly materialize the named properties for a report that reads them several times."""
        for name in property_names:
            setattr(self, name, Staged(getattr(self, name)).rows)
        return self

    def valued_postings(
        self, sides: Sequence[str] = SIDES, counted: bool = False
    ) -> DataFrame:
        """Return the postings with the ledger code and rouble value of their legs.

        If `counted` is set, count postings and spans first to decide on a shuffle hash join,
        which avoids sorting the postings.
        """
        spans = self.account_spans
        if counted and should_use_hash_join(
            spans.sparkSession, spans.count(), self.postings.count()
        ):
            spans = spans.hint("shuffle_hash")
        return with_leg_values(self.postings, spans, self.daily_rates, sides)

    def form_101(self, periods: Sequence[Period]) -> DataFrame:
        """Compute trial balances for `periods`, which must lie within this ledger's period."""
        spans = self.balance_spans_from_eve
        return form_101(self.turnover, spans, self.accounts, self.chart, periods)

    def _spans_and_rates(self, days: Collection[date]) -> tuple[DataFrame, DataFrame]:
        months = get_month_starts(days)
        spans = dimensions.account_spans(self.accounts, months)
        return spans, dimensions.daily_rates(self.rates, months)

    def _with_ends(self, versions: DataFrame, end_col: str) -> DataFrame:
        if not self.conventions.open_ended:
            return versions
        return versions.withColumn(
            end_col, F.expr(f"coalesce({end_col}, {date_literal(date.max)})")
        )


class StoredBooks(Books):
    """A period's ledger read from the stored marts, for reports that needn't recompute them."""

    @cached_property
    def turnover(self) -> DataFrame:
        return dimensions.with_rate(self._with_accounts(TURNOVER), self.daily_rates)

    @cached_property
    def opening_balances(self) -> DataFrame:
        return self.source.read(BALANCES, [self.period.eve])

    @cached_property
    def balance_spans(self) -> DataFrame:
        return balances.as_spans(self._with_accounts(BALANCES))

    def _with_accounts(self, mart: Table) -> DataFrame:
        df = self.source.read(mart, self.period.days())
        return point_in_time_join(df, self.account_spans, "account_rk")
