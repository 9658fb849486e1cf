"""Per-feed settings.

The yellow and green feeds go through the same stages with different column
names, typing and cleaning thresholds; a frozen ``FeedSpec`` holds those
differences so one set of functions serves both.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Typing kinds for bronze columns.
INT, DOUBLE, TIME, TEXT, CODE_TEXT, KEEP = "int", "double", "timestamp", "text", "code_text", "keep"


@dataclass(frozen=True)
class Range:
    column: str
    lo: float | None
    hi: float | None
    closed: bool = True


@dataclass(frozen=True)
class FeedSpec:
    name: str
    raw_table: str
    bronze_ns: str
    silver_ns: str
    bronze_table: str
    silver_table: str
    # Bronze column -> typing kind, in bronze column order. Names are matched
    # to raw columns ignoring case; the spelling here is the stored one.
    typing: tuple[tuple[str, str], ...]
    sanitize_names: bool = False
    pickup: str = "pickup_datetime"
    dropoff: str = "dropoff_datetime"
    vendor: str = "vendor_id"
    passengers: Range | None = None
    distance: Range | None = None
    amount: Range | None = None
    required: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()
    rate_key: str = "rate_code"
    rate_lookup_key: str = "rate_code_id"
    rate_lookup_desc: str = "rate_code_desc"
    keep_rate_keys: bool = True
    payment_key: str = "payment_type"
    payment_desc: str = "payment_desc"
    report_year: int = 2018
    fare: str = "fare_amount"
    tip: str = "tip_amount"
    tolls: str = "tolls_amount"
    total: str = "total_amount"
    trip_distance: str = "trip_distance"
    passenger_count: str = "passenger_count"
    pickup_zone: str | None = None
    dropoff_zone: str | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def bronze_columns(self) -> list[str]:
        return [c for c, _ in self.typing]

    @property
    def bronze_name(self) -> str:
        return f"{self.bronze_ns}.{self.bronze_table}"

    @property
    def silver_name(self) -> str:
        return f"{self.silver_ns}.{self.silver_table}"

    @property
    def lookup_names(self) -> dict[str, str]:
        return {
            "payment": f"{self.bronze_ns}.payment_ref",
            "rate": f"{self.bronze_ns}.rate_code_ref",
        }


YELLOW = FeedSpec(
    name="yellow",
    raw_table="yellow_trips",
    bronze_ns="nycdata_bronze",
    silver_ns="nycdata_silver",
    bronze_table="yellow_cab_trip",
    silver_table="yellow_cab_trips",
    typing=(
        ("trip_id", KEEP),
        ("src_file", KEEP),
        ("vendor_id", INT),
        ("pickup_datetime", TIME),
        ("dropoff_datetime", TIME),
        ("passenger_count", INT),
        ("trip_distance", DOUBLE),
        ("pickup_longitude", DOUBLE),
        ("pickup_latitude", DOUBLE),
        ("rate_code", INT),
        ("store_and_fwd_flag", INT),
        ("dropoff_longitude", DOUBLE),
        ("dropoff_latitude", DOUBLE),
        ("payment_type", TEXT),
        ("fare_amount", DOUBLE),
        ("surcharge", DOUBLE),
        ("mta_tax", DOUBLE),
        ("tip_amount", DOUBLE),
        ("tolls_amount", DOUBLE),
        ("total_amount", DOUBLE),
        ("pickup_location_id", TEXT),
        ("dropoff_location_id", TEXT),
    ),
    passengers=Range("passenger_count", 1, 6, closed=False),
    distance=Range("trip_distance", 1, 1000),
    amount=None,
    required=("vendor_id", "rate_code", "store_and_fwd_flag"),
    rate_key="rate_code",
    rate_lookup_key="rate_code_id",
    rate_lookup_desc="rate_code_desc",
    keep_rate_keys=True,
    payment_key="payment_type",
    payment_desc="n_payment_desc",
    report_year=2018,
    pickup_zone="pickup_location_id",
    dropoff_zone="dropoff_location_id",
)

GREEN = FeedSpec(
    name="green",
    raw_table="green_trips",
    bronze_ns="nycgreen_bronze",
    silver_ns="nycgreen_silver",
    bronze_table="green_cab_trip",
    silver_table="green_cab_trips",
    typing=(
        ("trip_id", KEEP),
        ("src_file", KEEP),
        ("VendorId", INT),
        ("lpep_pickup_datetime", TIME),
        ("Lpep_dropoff_datetime", TIME),
        ("Store_and_fwd_flag", INT),
        ("RateCodeID", INT),
        ("Pickup_longitude", DOUBLE),
        ("Pickup_latitude", DOUBLE),
        ("Dropoff_longitude", DOUBLE),
        ("Dropoff_latitude", DOUBLE),
        ("Passenger_count", INT),
        ("Trip_distance", DOUBLE),
        ("Fare_amount", DOUBLE),
        ("Extra", DOUBLE),
        ("Mta_tax", DOUBLE),
        ("Tip_amount", DOUBLE),
        ("Tolls_amount", DOUBLE),
        ("Ehail_fee", DOUBLE),
        ("improvement_surcharge", DOUBLE),
        ("Total_amount", DOUBLE),
        ("Payment_type", CODE_TEXT),
        ("Trip_type", INT),
    ),
    sanitize_names=True,
    pickup="lpep_pickup_datetime",
    dropoff="Lpep_dropoff_datetime",
    vendor="VendorId",
    passengers=Range("Passenger_count", 1, 6),
    distance=Range("Trip_distance", 1, 1000),
    amount=Range("Total_amount", 0, 1000, closed=False),
    required=("Payment_type", "Trip_type"),
    dropped=("Store_and_fwd_flag", "Ehail_fee"),
    rate_key="RateCodeID",
    rate_lookup_key="RateCodeID",
    rate_lookup_desc="RateCodeDesc",
    keep_rate_keys=False,
    payment_key="Payment_type",
    payment_desc="payment_desc",
    report_year=2016,
    fare="Fare_amount",
    tip="Tip_amount",
    tolls="Tolls_amount",
    total="Total_amount",
    trip_distance="Trip_distance",
    passenger_count="Passenger_count",
)

FHV = FeedSpec(
    name="fhv",
    raw_table="fhv_trips",
    bronze_ns="nycfhv_bronze",
    silver_ns="nycfhv_silver",
    bronze_table="fhv_trip",
    silver_table="fhv_trips",
    typing=(
        ("trip_id", KEEP),
        ("src_file", KEEP),
        ("dispatching_base_num", TEXT),
        ("pickup_datetime", TIME),
        ("dropOff_datetime", TIME),
        ("PUlocationID", INT),
        ("DOlocationID", INT),
        ("SR_Flag", INT),
        ("Affiliated_base_number", TEXT),
    ),
    pickup="pickup_datetime",
    dropoff="dropOff_datetime",
)
