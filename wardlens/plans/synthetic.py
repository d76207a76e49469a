"""Jobs that generate synthetic data. Jobs that take a source match its tables' row counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.draws import DEFAULT_SEED
from wardlens.operators import sampling, synthetic
from wardlens.plans.training import training_frame
from wardlens.schema import CLAIMS, TABLES
from wardlens.session import run_concurrently
from wardlens.sources.csv_files import read_csv, write_csv
from wardlens.sources.tables import Source, read_table, read_tables
from wardlens.sources.workspace import output_folder

DEFAULT_MEMBERS = 3000
DEFAULT_CLAIMS = 18000


def generate_tables(
    spark: SparkSession,
    output: str | None = None,
    *,
    members: int = DEFAULT_MEMBERS,
    claims: int = DEFAULT_CLAIMS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the given numbers of synthetic members and claims as CSV, and return the claims."""
    folder = output_folder(spark, output, "synthetic")
    _, written_claims = write_synthetic_tables(spark, folder, members, claims, seed)
    return written_claims


def generate_members(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write synthetic members as CSV, matching the source row count, and return them."""
    members = synthetic.members(
        spark, read_table(spark, source, "members").count(), seed
    )
    return _write_and_reload(
        members, output_folder(spark, output, "synthetic"), "members"
    )


def generate_claims(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write synthetic members and claims, matching the source row counts, and return the claims."""
    return generate_tables(spark, output, seed=seed, **table_sizes(spark, source))


def generate_claims_for_members(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    claims: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write synthetic claims for the source's members, defaulting to the source's claim count."""
    count = read_table(spark, source, "claims").count() if claims is None else claims
    claims_df = synthetic.claims_for(read_table(spark, source, "members"), count, seed)
    _write_and_reload(
        claims_df.select(*CLAIMS.names),
        output_folder(spark, output, "synthetic"),
        "claims",
    )
    return claims_df


def generate_providers(spark: SparkSession, *, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate the providers referenced by synthetic claims with the same seed."""
    return synthetic.providers(spark, seed=seed)


def generate_readmissions(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic readmission labels for the source's claims from a known risk formula."""
    return synthetic.generate_readmission_labels(training_frame(spark, source), seed)


def sample_members_with_replacement(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample members uniformly with replacement, exactly one per claim."""
    members, claims = read_tables(spark, source, "members", "claims")
    return sampling.sample_with_replacement(members, claims.count(), seed)


def table_sizes(spark: SparkSession, source: Source) -> dict[str, int]:
    """Return the row counts of the members and claims tables."""
    members, claims = read_tables(spark, source, "members", "claims")
    return dict(
        zip(
            ("members", "claims"),
            run_concurrently(spark, [members.count, claims.count]),
        )
    )


def write_synthetic_tables(
    spark: SparkSession,
    folder: str,
    member_count: int,
    claim_count: int,
    seed: int,
    compressed: bool = False,
) -> list[DataFrame]:
    """Write members and claims under `folder`/synthetic, and return the reloaded DataFrames."""
    tables = {
        "members": synthetic.members(spark, member_count, seed),
        "claims": synthetic.claims(spark, claim_count, member_count, seed),
    }
    writes = [
        partial(_write_and_reload, df, folder, name, compressed)
        for name, df in tables.items()
    ]
    return run_concurrently(spark, writes)


def _write_and_reload(
    rows: DataFrame, folder: str, table: str, compressed: bool = False
) -> DataFrame:
    path = f"{folder}/synthetic/{table}.csv"
    write_csv(rows, path, compressed)
    return read_csv(rows.sparkSession, path, TABLES[table])
