"""One entry point per job: ``job(spark, base_dir, ...) -> DataFrame``.

``base_dir`` is a dataset folder holding the operator's tables as
``<name>.parquet``.  Each job loads only the tables it needs under their
declared schemas and returns a lazy DataFrame; jobs whose purpose is to
maintain tables (dimensions, merges, loads) write them under the shared
output folder (see ``ridemart.storage``) and return what they wrote.

Jobs that depend on "today" take ``as_of`` (a date or ISO text); it
defaults to the current date.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart import ingestion, ride_totals, runs, storage
from ridemart.plans import (
    allocation,
    analytics,
    anomalies,
    approx,
    asked,
    chains,
    cleaning,
    coded,
    dimensions,
    erasure,
    facts,
    habits,
    ingest,
    models,
    network,
    quality,
    rider_changes,
    rider_overlap,
    suggestions,
    trip_spend,
    usage,
    warehouse,
)
from ridemart.sources.tables import Dataset


def _dims(ds: Dataset, as_of=None):
    return (
        dimensions.dim_trips(ds.trips),
        dimensions.dim_riders(ds.riders, as_of),
        dimensions.dim_payments(ds.payments),
        dimensions.dim_stations(ds.stations),
    )


# ---------------------------------------------------------------------------
# Star schema build


def _write_dim(spark, base_dir, name, df) -> DataFrame:
    return storage.write_table(df, storage.table_location(spark, base_dir, name))


def dim_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the trip dimension."""
    return _write_dim(spark, base_dir, "dim_trips", dimensions.dim_trips(Dataset(spark, base_dir).trips))


def dim_riders(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Write and return the rider dimension (ages at ``as_of``)."""
    return _write_dim(spark, base_dir, "dim_riders", dimensions.dim_riders(Dataset(spark, base_dir).riders, as_of))


def dim_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the payment dimension."""
    return _write_dim(spark, base_dir, "dim_payments", dimensions.dim_payments(Dataset(spark, base_dir).payments))


def dim_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the station dimension."""
    return _write_dim(spark, base_dir, "dim_stations", dimensions.dim_stations(Dataset(spark, base_dir).stations))


def warehouse_build(spark: SparkSession, base_dir: str, as_of=None, view_prefix: str = "") -> DataFrame:
    """Build the star schema: write the four dimensions and the wide fact, publish them as views.

    Views: ``dim_trips``, ``dim_riders``, ``dim_payments``, ``dim_stations``
    and ``fact_table`` (optionally prefixed).  Returns the fact as written.
    """
    return _build_star(spark, base_dir, _dims(Dataset(spark, base_dir), as_of), view_prefix)


def warehouse_build_csv(spark: SparkSession, csv_dir: str, as_of=None, narrow: bool = False,
                        view_prefix: str = "") -> DataFrame:
    """The same star schema from headerless CSV exports ``<csv_dir>/<name>.csv``.

    ``narrow=True`` binds the files to the legacy declarations (integer
    station ids, whole-unit money), which lose text station ids and cents.
    """
    from ridemart.sources import schemas
    from ridemart.sources.tables import read_csv

    declared = {
        "trips": schemas.NARROW_TRIPS if narrow else schemas.TRIPS,
        "riders": schemas.NARROW_RIDERS if narrow else schemas.RIDERS,
        "payments": schemas.NARROW_PAYMENTS if narrow else schemas.PAYMENTS,
        "stations": schemas.NARROW_STATIONS if narrow else schemas.STATIONS,
    }
    frames = {name: read_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema) for name, schema in declared.items()}
    dims = (
        dimensions.dim_trips(frames["trips"]),
        dimensions.dim_riders(frames["riders"], as_of),
        dimensions.dim_payments(frames["payments"]),
        dimensions.dim_stations(frames["stations"]),
    )
    return _build_star(spark, csv_dir, dims, view_prefix)


def _write_all(spark: SparkSession, base_dir: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write tables that do not depend on each other, as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(_write_dim, spark, base_dir, name, df) for name, df in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def _build_star(spark: SparkSession, base_dir: str, dims, view_prefix: str) -> DataFrame:
    """Write the four dimensions, then the fact."""
    built = _write_all(spark, base_dir, dict(zip(("dim_trips", "dim_riders", "dim_payments", "dim_stations"), dims)))
    fact = warehouse.fact_wide(built["dim_trips"], built["dim_riders"], built["dim_payments"], built["dim_stations"])
    built["fact_table"] = _write_dim(spark, base_dir, "fact_table", fact)
    for name, df in built.items():
        df.createOrReplaceTempView(view_prefix + name)
    return built["fact_table"]


# ---------------------------------------------------------------------------
# Reports over the wide fact, at the fact's grain


def minutes_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total ride minutes per start weekday over every trip, largest first."""
    return coded.minutes_by_weekday(dimensions.dim_trips(Dataset(spark, base_dir).trips))


def minutes_by_start_station(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Wide-fact ride minutes per start station, largest first (each trip once per payment of its rider)."""
    return coded.minutes_by_start_station(*_dims(Dataset(spark, base_dir), as_of))


def minutes_by_end_station(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Wide-fact ride minutes per end station, largest first (each trip once per payment of its rider)."""
    return coded.minutes_by_end_station(*_dims(Dataset(spark, base_dir), as_of))


def minutes_by_rider_age(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Wide-fact ride minutes per rider and current age, largest first."""
    return coded.minutes_by_rider_age(*_dims(Dataset(spark, base_dir), as_of))


def minutes_by_membership(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Wide-fact ride minutes of members, casual riders and unknown riders, largest first."""
    return coded.minutes_by_membership(*_dims(Dataset(spark, base_dir), as_of))


def spend_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments per month of year (years pooled), month descending."""
    return coded.spend_by_month(dimensions.dim_payments(Dataset(spark, base_dir).payments))


def spend_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments per quarter of year (years pooled), quarter ascending."""
    return coded.spend_by_quarter(dimensions.dim_payments(Dataset(spark, base_dir).payments))


def spend_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments per calendar year, ascending."""
    return coded.spend_by_year(dimensions.dim_payments(Dataset(spark, base_dir).payments))


def spend_by_age(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Wide-fact payment amounts per current age, oldest first."""
    return coded.spend_by_age(*_dims(Dataset(spark, base_dir), as_of))


def spend_by_rider_month(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Payments joined to the wide fact by rider, per fact rider and month of year."""
    return coded.spend_by_rider_month(*_dims(Dataset(spark, base_dir), as_of))


def rider_minutes_and_spend(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Each known rider's wide-fact minutes beside wide-fact payments, most minutes first."""
    return coded.rider_minutes_and_spend(*_dims(Dataset(spark, base_dir), as_of))


def spend_detail(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Wide-fact payments beside the account start of the rider whose id equals the payment id."""
    ds = Dataset(spark, base_dir)
    trips, riders, payments, stations = _dims(ds, as_of)
    # only payments whose id is also a rider's can appear, so the others go before they meet the trips
    paired = riders.where("account_start_date IS NOT NULL").select(F.col("rider_id").alias("payment_id"))
    payments = payments.join(paired, "payment_id", "left_semi")
    return coded.spend_detail(warehouse.fact_wide(trips, riders, payments, stations), riders, as_of)


# ---------------------------------------------------------------------------
# Facts and reports at the right grain


def fact_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the trip-grain fact."""
    ds = Dataset(spark, base_dir)
    return _write_dim(spark, base_dir, "fact_trips", facts.fact_trips(ds.trips, ds.stations, ds.riders))


def fact_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the payment-grain fact."""
    ds = Dataset(spark, base_dir)
    return _write_dim(spark, base_dir, "fact_payments", facts.fact_payments(ds.payments, ds.riders))


def _fact_trips(spark, base_dir) -> DataFrame:
    ds = Dataset(spark, base_dir)
    return facts.fact_trips(ds.trips, ds.stations, ds.riders)


def _fact_payments(spark, base_dir) -> DataFrame:
    ds = Dataset(spark, base_dir)
    return facts.fact_payments(ds.payments, ds.riders)


def ride_time_by_weekday_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides, total and mean minutes per start weekday and hour, each trip once."""
    return asked.ride_time_by_weekday_hour(_fact_trips(spark, base_dir))


def ride_time_by_start_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides, total and mean minutes per start station, each trip once."""
    return asked.ride_time_by_start_station(_fact_trips(spark, base_dir))


def ride_time_by_end_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides, total and mean minutes per end station, each trip once."""
    return asked.ride_time_by_end_station(_fact_trips(spark, base_dir))


def ride_time_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides, total and mean minutes per start and end station pair, each trip once."""
    return asked.ride_time_by_route(_fact_trips(spark, base_dir))


def ride_time_by_age_at_ride(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides, total and mean minutes per rider age on the day of the ride."""
    return asked.ride_time_by_age_at_ride(_fact_trips(spark, base_dir))


def ride_time_by_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides, total and mean minutes of members against casual riders, each trip once."""
    return asked.ride_time_by_membership(_fact_trips(spark, base_dir))


def age_band_ride_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides, total and mean minutes per ten-year band of age at the ride."""
    return asked.age_band_ride_stats(_fact_trips(spark, base_dir))


def spend_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend per calendar month, quarter and year with subtotals and a grand total."""
    return asked.spend_by_period(dimensions.dim_payments(Dataset(spark, base_dir).payments))


def spend_by_age_at_signup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each paying rider's total spend beside age at account start."""
    return asked.spend_by_age_at_signup(_fact_payments(spark, base_dir))


def rider_month_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides, minutes and spend per rider and calendar month, trips and payments kept apart."""
    ds = Dataset(spark, base_dir)
    return asked.rider_month_activity(ds.trips, ds.payments)


def spend_by_monthly_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rider's spend beside the rides they average per active month."""
    return asked.spend_by_monthly_rides(rider_month_activity(spark, base_dir))


def spend_by_monthly_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rider's spend beside the ride minutes they average per active month."""
    return asked.spend_by_monthly_minutes(rider_month_activity(spark, base_dir))


# ---------------------------------------------------------------------------
# Validation and cleanup


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of every column of the six input tables."""
    ds = Dataset(spark, base_dir)
    return quality.column_profile({name: getattr(ds, name) for name in Dataset.NAMES})


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rider and station references that match no row of their table, with row counts."""
    ds = Dataset(spark, base_dir)
    return quality.orphan_references(ds.trips, ds.payments, ds.riders, ds.stations)


def trip_quality_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip rows with bad times, odd durations or unknown references, one flag per check."""
    ds = Dataset(spark, base_dir)
    return quality.trip_quality_flags(ds.trips, ds.stations, ds.riders)


def duplicate_trip_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip ids carried by several rows, with copies and distinct versions."""
    return quality.duplicate_trip_report(Dataset(spark, base_dir).trips)


def dedupe_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the trips table with one row per trip id."""
    return _write_dim(spark, base_dir, "trips_deduplicated", quality.dedupe_trips(Dataset(spark, base_dir).trips))


def dedupe_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the payments table with one row per payment id."""
    return _write_dim(
        spark, base_dir, "payments_deduplicated", quality.dedupe_payments(Dataset(spark, base_dir).payments)
    )


# ---------------------------------------------------------------------------
# Rider change feed


def merge_rider_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the current riders table (snapshot plus change feed)."""
    ds = Dataset(spark, base_dir)
    return _write_dim(spark, base_dir, "riders_current", rider_changes.merge_rider_changes(ds.riders, ds.rider_updates))


def rider_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the rider history table (validity intervals)."""
    ds = Dataset(spark, base_dir)
    return _write_dim(spark, base_dir, "rider_history", rider_changes.rider_history(ds.riders, ds.rider_updates))


# ---------------------------------------------------------------------------
# Landed trip files


def _landed(spark: SparkSession, base_dir: str) -> DataFrame:
    root = storage.table_location(spark, base_dir, "landing")
    return ingestion.load_landed_files(spark, Dataset(spark, base_dir).trip_landing, root)


def ingest_trip_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load new landed files (restartable) and return the trip upload table."""
    return ingestion.uploads(_landed(spark, base_dir))


def trip_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load new landed files (restartable) and return the quarantined lines."""
    return ingestion.quarantine(_landed(spark, base_dir))


def upload_lateness_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: good and bad lines and how late its trips arrived."""
    return ingest.upload_lateness_by_file(_landed(spark, base_dir))


def merge_trip_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the trips table with all loaded uploads merged in by trip id."""
    merged = ingest.merge_trip_uploads(Dataset(spark, base_dir).trips, ingestion.uploads(_landed(spark, base_dir)))
    return _write_dim(spark, base_dir, "trips_merged", merged)


def warehouse_refresh(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Take in new trip files, rider changes and payments, and write all dimensions and facts anew; returns the trip fact.

    Each landed file is loaded once.  The tables follow from what has been delivered and not from when, so a run
    without new input writes the same rows, and a stopped run is made good by the next.  Trips carry their rider's
    membership and age as of the ride.  Merged trips are stored once, as the trip dimension, from which the fact is made.
    """
    ds = Dataset(spark, base_dir)
    merged = ingest.merge_trip_uploads(ds.trips, ingestion.uploads(_landed(spark, base_dir)))
    sources = _write_all(spark, base_dir, {
        "dim_trips": dimensions.dim_trips(merged),
        "riders_current": rider_changes.merge_rider_changes(ds.riders, ds.rider_updates),
        "rider_history": rider_changes.rider_history(ds.riders, ds.rider_updates),
        "payments_deduplicated": quality.dedupe_payments(ds.payments),
    })
    trips, riders, history, payments = sources.values()
    return _write_all(spark, base_dir, {
        "dim_riders": dimensions.dim_riders(riders, as_of),
        "dim_payments": dimensions.dim_payments(payments),
        "dim_stations": dimensions.dim_stations(ds.stations),
        "fact_payments": facts.fact_payments(payments, riders),
        "fact_trips": facts.fact_trips_as_of(trips, ds.stations, history),
    })["fact_trips"]


def incremental_ride_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count new and corrected trips since the last run and return the totals behind all ride-time reports."""
    ds = Dataset(spark, base_dir)
    root = storage.table_location(spark, base_dir, "ride_totals")
    ride_totals.update(ds.trips, ds.trip_landing, ds.riders, root)
    return ride_totals.totals(spark, root)


def clean_source_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write clean versions of the delivered tables and a table of unreadable values; returns the trips.

    Times, bike types and station ids that are written in another way are brought into one form, so that reports don't lose
    their rows.
    """
    ds = Dataset(spark, base_dir)
    return _write_all(spark, base_dir, {
        "clean_trips": cleaning.clean_trips(ds.trips, ds.stations),
        "clean_riders": cleaning.clean_riders(ds.riders),
        "clean_stations": cleaning.clean_stations(ds.stations),
        "clean_payments": cleaning.clean_payments(ds.payments),
        "unreadable_values": cleaning.unreadable(ds.trips, ds.riders),
    })["clean_trips"]


def erase_removed_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all tables and landed lines without the riders whose accounts were removed; returns the trips.

    Rides and payments stay, without the rider's id.  Of the rider only the removal stays on record.
    """
    ds = Dataset(spark, base_dir)
    removed = erasure.removed_riders(ds.riders, ds.rider_updates)
    erased = _write_dim(spark, base_dir, "erased_riders", removed)
    riders = ds.riders.join(erased, ds.riders["rider_id"] == erased["erased"], "left_anti")
    changes = erasure.only_removals(ds.rider_updates, erased)
    return _write_all(spark, base_dir, {
        "trips_after_erasure": erasure.without_id(ds.trips, "member_id", erased),
        "payments_after_erasure": erasure.without_id(ds.payments, "rider_id", erased),
        "riders_after_erasure": riders,
        "rider_updates_after_erasure": changes,
        "rider_history_after_erasure": rider_changes.rider_history(riders, changes),
        "trip_landing_after_erasure": erasure.lines_without_ids(ds.trip_landing, erased),
    })["trips_after_erasure"]


# ---------------------------------------------------------------------------
# Money paid for trips


def fact_trip_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the trip spend fact: each trip's minutes and the money paid for it."""
    ds = Dataset(spark, base_dir)
    fact = trip_spend.fact_trip_spend(ds.trips, ds.trip_payments, ds.payments, ds.riders)
    return _write_dim(spark, base_dir, "fact_trip_spend", fact)


def spend_by_start_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money earned by the rides from each start station, beside their number and minutes."""
    ds = Dataset(spark, base_dir)
    return trip_spend.spend_by_start_station(ds.trips, ds.trip_payments, ds.payments)


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment against the trips it covers: money not accounted for, unknown trips, trips of other riders."""
    ds = Dataset(spark, base_dir)
    return trip_spend.payment_reconciliation(ds.payments, ds.trip_payments, ds.trips)


# ---------------------------------------------------------------------------
# Operational analytics


def payment_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the parts of every payment with the rides they paid for."""
    ds = Dataset(spark, base_dir)
    return _write_dim(spark, base_dir, "payment_allocation", allocation.payment_allocation(ds.payments, ds.trip_payments, ds.trips))


def overlapping_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of trips in which one rider account rode two bikes at once."""
    return usage.overlapping_trips(Dataset(spark, base_dir).trips)


def peak_bikes_in_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """The greatest number of bikes in use at the same time on each day, and when."""
    return usage.peak_bikes_in_use(Dataset(spark, base_dir).trips)


def rider_age_histogram(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Riders' current ages in ten equal-width bins."""
    return analytics.rider_age_histogram(spark, Dataset(spark, base_dir).riders, as_of)


def membership_share_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member, casual and unknown rides per start station, with the member share."""
    ds = Dataset(spark, base_dir)
    return analytics.membership_share_by_station(ds.trips, ds.riders)


def revenue_per_minute_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money taken against ride minutes per calendar month."""
    ds = Dataset(spark, base_dir)
    return analytics.revenue_per_minute_monthly(ds.trips, ds.payments)


def round_trip_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rides from each start station that return to it."""
    return analytics.round_trip_share(Dataset(spark, base_dir).trips)


def monthly_active_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct riders who rode and who paid per calendar month."""
    ds = Dataset(spark, base_dir)
    return analytics.monthly_active_riders(ds.trips, ds.payments)


def rider_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rider account: trips, first and last ride, minutes, payments and spend."""
    ds = Dataset(spark, base_dir)
    return analytics.rider_lifetime_summary(ds.riders, ds.trips, ds.payments)


def station_daily_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per station and day, for rebalancing."""
    return analytics.station_daily_flow(Dataset(spark, base_dir).trips)


def station_rebalancing_need(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running surplus or shortage of bikes per station and day, to size bike moves."""
    return analytics.station_rebalancing_need(Dataset(spark, base_dir).trips)


def account_growth_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rider accounts opened, closed and open at the end of each month."""
    return analytics.account_growth_monthly(Dataset(spark, base_dir).riders)


def rider_history_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trip with the rider account as it was when the trip started."""
    ds = Dataset(spark, base_dir)
    return rider_changes.rider_history_as_of(ds.trips, ds.riders, ds.rider_updates)


def rider_outings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rider's rides chained into outings."""
    return habits.rider_outings(Dataset(spark, base_dir).trips)


def account_survival(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Share of accounts still open after each month of membership, by the year they started."""
    return habits.account_survival(Dataset(spark, base_dir).riders, as_of)


def demand_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations and days with unusually many or few departures."""
    return anomalies.demand_anomalies(Dataset(spark, base_dir).trips)


def shared_riders_between_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many riders any two stations have in common.  Summaries are stored, and new trips are added to them."""
    trips, root = Dataset(spark, base_dir).trips, storage.table_location(spark, base_dir, "station_riders")
    done = runs.committed(spark, root)
    new = runs.new_files([trips], done)
    if new:
        run = storage.new_run_id()
        rider_overlap.summaries(trips.where(runs.within(new))).write.parquet(f"{root}/summaries/run={run}")
        runs.commit(spark, root, done, run, new)
    stored = runs.stored(spark, root, "summaries", runs.committed(spark, root))
    return rider_overlap.shared_riders(storage.write_table(rider_overlap.merged(stored), f"{root}/stations"))


def frequent_station_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequences of stations from which many riders set off one after the other."""
    return chains.frequent_station_chains(Dataset(spark, base_dir).trips)


def top_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most ridden routes of each calendar month."""
    return analytics.top_routes(Dataset(spark, base_dir).trips)


def trip_distance_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle distance between each trip's stations and its average speed."""
    ds = Dataset(spark, base_dir)
    return analytics.trip_distance_speed(ds.trips, ds.stations)


def nearest_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's three nearest other stations."""
    return analytics.nearest_stations(Dataset(spark, base_dir).stations)


def rides_rolling_7day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rides with a trailing seven-day average, every date of the range."""
    return analytics.rides_rolling_7day(Dataset(spark, base_dir).trips)


def rider_trip_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rider's trips numbered in time order with the gap since the previous one."""
    return analytics.rider_trip_sequence(Dataset(spark, base_dir).trips)


def rider_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Riders of each account-start cohort active in each later month."""
    ds = Dataset(spark, base_dir)
    return analytics.rider_cohort_retention(ds.riders, ds.trips)


def inactive_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rider accounts with neither a trip nor a payment."""
    ds = Dataset(spark, base_dir)
    return analytics.inactive_riders(ds.riders, ds.trips, ds.payments)


def hourly_demand_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rides per bike type, weekday and hour of day."""
    return analytics.hourly_demand_by_type(Dataset(spark, base_dir).trips)


def station_peak_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Busiest departure hour of each start station."""
    return analytics.station_peak_hour(Dataset(spark, base_dir).trips)


def approx_distinct_riders_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct riders departing from each start station."""
    return approx.approx_distinct_riders_by_station(Dataset(spark, base_dir).trips)


def approx_trip_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ride minutes per bike type."""
    return approx.approx_trip_duration_quantiles(Dataset(spark, base_dir).trips)


def approx_monthly_active_riders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct riders riding in each calendar month."""
    return approx.approx_monthly_active_riders(Dataset(spark, base_dir).trips)


def approx_heavy_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes carrying at least 0.5% of rides, with their ride counts."""
    return approx.approx_heavy_routes(Dataset(spark, base_dir).trips)


def station_flow_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of each station over the ride-weighted route graph."""
    return network.station_flow_rank(Dataset(spark, base_dir).trips)


def fastest_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quickest known way from every station to every other, changes of bike included."""
    return network.fastest_connections(Dataset(spark, base_dir).trips)


def station_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of stations in the route graph."""
    return network.station_clusters(Dataset(spark, base_dir).trips)


# ---------------------------------------------------------------------------
# Models


def rider_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour segment of each rider (k-means on ride and spend habits)."""
    ds = Dataset(spark, base_dir)
    return models.rider_segments(ds.riders, ds.trips, ds.payments)


def membership_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likelihood that each casual rider behaves like a member."""
    ds = Dataset(spark, base_dir)
    return models.membership_propensity(ds.riders, ds.trips, ds.payments)


def station_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten stations for each rider that they haven't used yet but may like.

    Also writes how often a held-back station is among the suggestions, beside the same for the most used stations.
    """
    ds = Dataset(spark, base_dir)
    used = suggestions.numbered(suggestions.used_stations(ds.trips, ds.stations))
    # both learn from the riders' habits in many short stages, which leave room for each other
    with ThreadPoolExecutor(max_workers=2) as pool:
        rates = pool.submit(lambda: _write_dim(spark, base_dir, "station_suggestions_hit_rates", suggestions.hit_rates(used)))
        found = pool.submit(lambda: _write_dim(spark, base_dir, "station_suggestions", suggestions.station_suggestions(used)))
        rates.result()
        return found.result()


def station_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next week's daily departures per station."""
    ds = Dataset(spark, base_dir)
    return models.station_demand_forecast(ds.trips, ds.stations)


def trip_duration_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted ride minutes per trip from a model trained on past rides."""
    ds = Dataset(spark, base_dir)
    return models.trip_duration_predictions(ds.trips, ds.stations, ds.riders)
