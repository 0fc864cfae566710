"""Who is who, and who must be forgotten: persons behind accounts and addresses, and erasure on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podlake.operators.graph import bipartite_components
from podlake.plans.silver import winning_versions
from podlake.session import fresh_run_folder, materialise
from podlake.sources.raw import Landing, raw_path, read_landing, read_raw

#: Columns with personal data, and the column that names the account they belong to.
PERSONAL = {
    "raw_users": ("raw_id", ("email", "display_name")),
    "raw_studios": ("user_id", ("studio_name",)),
    "raw_recordings": ("host_user_id", ("session_title",)),
    "raw_participants": ("user_id", ("guest_email",)),
}


def address(text: Column | str) -> Column:
    """An email address without case and outer white space; null if nothing is left."""
    return F.nullif(F.lower(F.btrim(text, F.lit(" \t\r\n"))), F.lit(""))


def person_identities(raw_users: DataFrame, raw_participants: DataFrame) -> DataFrame:
    """Accounts and addresses with the person that they belong to.

    Accounts that ever had an address in common are one person, directly or
    through others. A person is named by the smallest account id, or by the
    address of a guest without an account.
    """
    held = materialise(raw_users.where("raw_id is not null").select("raw_id", address("email").alias("address")).distinct())
    joined = held.where("address is not null")
    components = bipartite_components(joined, "raw_id", "address")
    accounts = held.select("raw_id").distinct().join(components, "raw_id", "left").select(
        F.lit("account").alias("kind"), F.col("raw_id").alias("identity"), F.coalesce("component", "raw_id").alias("owner"))
    owned = joined.join(components, "raw_id").groupBy("address").agg(F.min("component").alias("owner"))
    seen = raw_participants.select(address("guest_email").alias("address")).unionByName(
        raw_users.select(address("email").alias("address"))).where("address is not null").distinct()
    addresses = owned.join(seen, "address", "full").select(F.lit("address").alias("kind"), F.col("address").alias("identity"), "owner")
    known = accounts.unionByName(addresses.where("owner is not null"))
    sizes = known.groupBy("owner").agg(*[F.count_if(F.col("kind") == kind).alias(name)
                                         for kind, name in (("account", "accounts"), ("address", "addresses"))])
    alone = addresses.where("owner is null").select(
        "kind", "identity", F.col("identity").alias("person_id"), F.lit(0).cast("long").alias("accounts"), F.lit(1).cast("long").alias("addresses"))
    return known.join(sizes, "owner").select("kind", "identity", F.col("owner").alias("person_id"), "accounts", "addresses").unionByName(alone)


def _flagged(rows: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """The rows with ``flag`` true where ``column`` is one of the distinct ``keys``, else null.

    Rows without a value, such as the many participants without an account, are spread by a hash of their own.
    """
    own = F.coalesce(column, F.xxhash64("raw_id", "_filename").cast("string"))
    wanted = keys.select(F.lit(False).alias("_missing"), F.col(keys.columns[0]).alias("_key"), F.lit(True).alias(flag))
    return rows.withColumn("_missing", F.isnull(column)).withColumn("_key", own).join(wanted, ["_missing", "_key"], "left").drop(
        "_missing", "_key")


def without_personal_data(landing: Landing, accounts: DataFrame) -> dict[str, DataFrame]:
    """The landing tables with the personal data of some accounts set to null, in every version and repetition.

    ``accounts`` holds their ``raw_id``. Guests who gave one of the accounts'
    addresses lose it too; another account with the same address keeps its own
    rows. No row goes.
    """
    accounts = accounts.distinct()
    tables = landing.by_name()
    addresses = landing.users.join(accounts, "raw_id", "left_semi").select(address("email").alias("address")).where(
        "address is not null").distinct()
    cleaned = {}
    for table, (account, columns) in PERSONAL.items():
        rows = tables[table]
        marked = _flagged(rows, account, accounts, "_erase")
        erase = F.col("_erase").isNotNull()
        if table == "raw_participants":
            marked = _flagged(marked.withColumn("_address", address("guest_email")), "_address", addresses, "_known")
            erase = erase | F.col("_known").isNotNull()
        cleaned[table] = marked.select(*[F.when(~erase, F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns])
    return cleaned


def erase_accounts(landing: Landing, accounts: DataFrame, folder: str) -> DataFrame:
    """Write copies of the landing tables without the accounts' personal data to a new folder.

    The landing tables stay as they are. Returns, for each column with personal
    data, the copy's rows and how many values are gone, both counted in what was
    written.
    """
    report = None
    for table, copy in without_personal_data(landing, accounts).items():
        path = raw_path(folder, table)
        copy.write.parquet(path)
        columns = PERSONAL[table][1]
        values = lambda rows: rows.agg(F.count(F.lit(1)).alias("n"), F.array(*[F.count(c) for c in columns]).alias("values"))
        before, after = values(landing.by_name()[table]).first(), values(read_raw(copy.sparkSession, path, table)).first()
        counts = copy.sparkSession.createDataFrame(
            [(table, c, after.n, b - a) for c, b, a in zip(columns, before["values"], after["values"])],
            "table_name string, column_name string, rows_total long, values_erased long")
        report = counts if report is None else report.unionByName(counts)
    return report


# Jobs over a landing folder -------------------------------------------------

def resolve_person_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person behind every account and address."""
    landing = read_landing(spark, source_dir)
    return person_identities(landing.users, landing.participants)


def erase_account_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the landing history without the personal data of accounts that have left the service."""
    landing = read_landing(spark, source_dir)
    left = winning_versions(landing.users, "raw_users").where("lower(trim(plan_status)) = 'churned'").select("raw_id")
    return erase_accounts(landing, materialise(left), fresh_run_folder(spark, "erased"))
