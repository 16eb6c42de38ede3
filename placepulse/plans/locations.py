"""Jobs around the place master, over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placepulse.operators import competition, complaints, history, listing_links, master, matching, reports, unified
from placepulse.plans.models import LocationModels
from placepulse.sources.scratch import materialize


class UniformSources:
    """The raw tables of one folder with one row per place, review, listing and profile.

    The current places and the master are stored when first used, because every job here reads them more than once.
    """

    def __init__(self, spark: SparkSession, source_dir: str, warehouse: str | None = None):
        self.models = LocationModels(spark, source_dir, warehouse=warehouse)
        self.places = materialize(master.current_places(self.models.raw("places")))
        self.master = self.models.store("place_master", master.place_master(self.places))

    def reviews(self) -> DataFrame:
        return reports.dedupe_reviews(self.models.raw("reviews"))

    def listings(self) -> DataFrame:
        return history.current_listings(self.models.raw("listings"))

    def profiles(self) -> DataFrame:
        return matching.current_profiles(self.models.raw("business_profiles"))


def place_master(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store one current, uniform record per place; returns the stored table."""
    return UniformSources(spark, source_dir, warehouse).master


def profile_place_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place that each business profile describes, and what the match rests on."""
    sources = UniformSources(spark, source_dir)
    return matching.profile_place_match(sources.master, sources.profiles())


def listing_place_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current listings whose phone, postcode or city contradicts their place."""
    sources = UniformSources(spark, source_dir)
    return listing_links.listing_place_mismatch(sources.listings(), sources.master)


def relink_orphan_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """A proposed place for each current listing whose place is missing or unknown."""
    sources = UniformSources(spark, source_dir)
    return listing_links.relink_orphan_listings(sources.listings(), sources.master)


def nearby_competitors(spark: SparkSession, source_dir: str, radius_m: float = competition.RADIUS_M) -> DataFrame:
    """How each active place compares with its competitors in the neighbourhood."""
    sources = UniformSources(spark, source_dir)
    return competition.nearby_competitors(sources.master, sources.models.int_review_metrics, radius_m)


def brand_complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words most typical of each brand's negative reviews."""
    sources = UniformSources(spark, source_dir)
    return complaints.brand_complaint_words(materialize(sources.reviews()), sources.master)


def unified_locations(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store one record per location, joined from all four sources; returns the stored table."""
    sources = UniformSources(spark, source_dir, warehouse)
    listings = materialize(sources.listings())
    links = listing_links.relink_orphan_listings(listings, sources.master)
    profiles = materialize(sources.profiles())
    matches = matching.profile_place_match(sources.master, profiles)
    found = unified.unified_locations(
        sources.places, sources.master, sources.reviews(), listing_links.relinked(listings, links),
        unified.place_profiles(matches, profiles),
    )
    return sources.models.store("unified_locations", found)
