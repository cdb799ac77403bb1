"""Definitions of the six feeds: schemas, business keys, imputation rules and published names.

Every job is driven by these definitions, so adding a feed or measure only requires changes here.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum


class Statistic(Enum):
    """A statistic of the reported values, used for imputation instead of a constant."""

    MEAN = "mean"


Fill = Statistic | int | float | str


@dataclass(frozen=True)
class Field:
    """A column in a feed's schema.

    ``fill`` replaces missing values during cleaning. For measures in daily feeds, ``metric`` is the
    published metric name and ``decimals`` is the number of decimal places in the source files.
    """

    name: str
    sql_type: str
    fill: Fill | None = None
    metric: str | None = None
    decimals: int | None = None

    @property
    def is_measure(self) -> bool:
        return self.sql_type in ("int", "double")


@dataclass(frozen=True)
class Feed:
    """Definition of a CSV feed delivered by every site."""

    source: str
    table: str
    fact: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def file_name(self) -> str:
        return f"{self.table}.csv"

    @property
    def is_daily(self) -> bool:
        """Whether the feed has one record per site and day, as opposed to being an event log."""
        return self.key == SITE_DAY_KEY

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def header(self) -> list[str]:
        """The source CSV header columns. Excludes ``site_id``, which is added at ingestion."""
        return [name for name in self.columns if name != "site_id"]

    @property
    def measures(self) -> list[Field]:
        return [field for field in self.fields if field.is_measure]

    @property
    def fills(self) -> dict[str, Fill]:
        return {
            field.name: field.fill for field in self.fields if field.fill is not None
        }

    @property
    def typed_schema(self) -> dict[str, str]:
        return {field.name: field.sql_type for field in self.fields}

    @property
    def text_schema(self) -> dict[str, str]:
        return self.typed_schema | dict.fromkeys(self.header, "string")


SITE_DAY_KEY = ("site_id", "date")
SERIES_KEY = ("site_id", "metric_name")
METRIC_KEY = ("site_id", "date", "metric_name")

EVENT_METRIC_PREFIX = "ops_events_"
UNKNOWN_TYPE = "unknown"
INCIDENT_TYPE = "incident"
CHANGE_TYPES = ("deploy", "config_change")

# Allowed lateness in days after a record's date, for jobs that need a cutoff for late data.
ALLOWED_DELAY_DAYS = 5

_SITE = Field("site_id", "bigint")
_DATE = Field("date", "date")
_INGESTION_DATE = Field("ingestion_date", "date")


def _count(name: str, metric: str | None = None) -> Field:
    return Field(name, "int", fill=0, metric=metric or name)


def _double_field(name: str, decimals: int, metric: str | None = None) -> Field:
    return Field(
        name, "double", fill=Statistic.MEAN, metric=metric or name, decimals=decimals
    )


def _daily_feed(source: str, table: str, fact: str, *measures: Field) -> Feed:
    return Feed(
        source, table, fact, SITE_DAY_KEY, (_SITE, _DATE, *measures, _INGESTION_DATE)
    )


SALES = _daily_feed(
    "sales",
    "sales_daily",
    "fact_sales_daily",
    _count("orders"),
    _double_field("revenue", decimals=2),
)
WEB_TRAFFIC = _daily_feed(
    "web_traffic",
    "web_traffic_daily",
    "fact_traffic_daily",
    _count("visits", metric="traffic_visits"),
    _count("unique_visitors", metric="traffic_unique_visitors"),
)
APP_PERFORMANCE = _daily_feed(
    "app_performance",
    "app_performance_daily",
    "fact_performance_daily",
    _double_field("avg_response_time_ms", decimals=1),
    _double_field("error_rate_pct", decimals=3),
)
MARKETING = _daily_feed(
    "marketing",
    "marketing_spend_daily",
    "fact_marketing_daily",
    _double_field("spend", decimals=2, metric="marketing_spend"),
)
CUSTOMERS = _daily_feed(
    "customers",
    "customers_daily",
    "fact_customers_daily",
    _count("new_customers"),
    _count("churned_customers"),
)
OPS_EVENTS = Feed(
    "ops_events",
    "ops_events",
    "fact_ops_events_daily",
    key=("event_id",),
    fields=(
        Field("event_id", "string"),
        _SITE,
        _DATE,
        Field("event_type", "string", fill=UNKNOWN_TYPE),
        Field("event_count", "int", fill=0),
        _INGESTION_DATE,
    ),
)

DAILY_FEEDS = (SALES, WEB_TRAFFIC, APP_PERFORMANCE, MARKETING, CUSTOMERS)
FEEDS = (*DAILY_FEEDS, OPS_EVENTS)

DAILY_MEASURES = tuple(measure for feed in DAILY_FEEDS for measure in feed.measures)
DAILY_METRICS = tuple(measure.metric for measure in DAILY_MEASURES)
MEAN_FILLED_METRICS = tuple(
    m.metric for m in DAILY_MEASURES if m.fill is Statistic.MEAN
)
