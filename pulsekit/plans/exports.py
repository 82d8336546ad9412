"""Taking the raw exports in and passing them on: loading text files, publishing copies without identities."""

from __future__ import annotations

import os
import secrets
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.columns import is_valid
from pulsekit.operators.storage import write_table, write_text
from pulsekit.session import scratch_folder
from pulsekit.sources.raw import RAW_TABLES, read_raw

#: An employee number has 63 bits; it is mixed as a left part of 31 and a right part of 32 bits.
RIGHT_BITS = 32
LEFT_MASK, RIGHT_MASK = (1 << 31) - 1, (1 << 32) - 1


def load_text_exports(spark: SparkSession, text_dir: str, out_dir: str) -> DataFrame:
    """Load the four exports from delimited text files and write them as typed tables, every row kept.

    Files lie in ``<text_dir>/<table>.csv``, one file or a folder of them, in
    the format that ``read_raw`` describes; ids that aren't integers become
    NULL.  Output, from the written tables: table_name, n_rows,
    n_null_employee, n_people (distinct, with company), n_null_text and
    text_chars (code points; 0 without texts).
    """
    found = []
    for table in RAW_TABLES:
        path = os.path.join(out_dir, table)
        write_table(read_raw(spark, os.path.join(text_dir, f"{table}.csv"), table, "csv"), path, "zstd")
        stored = spark.read.parquet(path)
        text = [F.count_if(F.col("txt").isNull()), F.sum(F.length("txt"))] if "txt" in stored.columns else [F.lit(0)] * 2
        per_person = stored.groupBy("companyAlias", "employee").agg(
            F.count(F.lit(1)).alias("n"), text[0].alias("no_text"), text[1].alias("chars"))
        known = F.col("companyAlias").isNotNull() & F.col("employee").isNotNull()
        found.append(per_person.agg(
            F.sum("n").alias("n_rows"), F.sum(F.when(F.col("employee").isNull(), F.col("n"))).alias("n_null_employee"),
            F.count_if(known).alias("n_people"), F.sum("no_text").alias("n_null_text"), F.sum("chars").alias("text_chars")
        ).select(F.lit(table).alias("table_name"), *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
            "n_rows", "n_null_employee", "n_people", "n_null_text", "text_chars"))))
    return reduce(DataFrame.unionByName, found)


def _keyed(secret: str, *values: Column | str) -> Column:
    """A keyed SHA-256 digest of the values; without the secret it can't be computed for a guessed value."""
    texts = (F.lit(v) if isinstance(v, str) else v.cast("string") for v in values)
    return F.sha2(F.concat_ws("|", F.lit(secret), *texts).cast("binary"), 256)


def with_pseudonyms(rows: DataFrame, secret: str, company: str = "companyAlias", employee: str = "employee") -> DataFrame:
    """Employee numbers above 0 become others above 0, by a secret permutation that each company has of its own.

    A number is cut in two parts, and in turn each is changed by a keyed digest
    of the other.  Every step can be undone with the secret, so two people of a
    company never get the same pseudonym, and no table of pseudonyms is needed.
    """
    its_company = F.coalesce(F.concat(F.lit("="), company), F.lit(""))

    def changed(step: int, left: Column, right: Column) -> Column:
        """The left part after an even step, the right part after an odd one."""
        own, other, mask = (right, left, RIGHT_MASK) if step % 2 else (left, right, LEFT_MASK)
        digest = F.substring(_keyed(secret, "employee", its_company, str(step), other), 1, 8)
        return own.bitwiseXOR(F.conv(digest, 16, 10).cast("long").bitwiseAND(F.lit(mask)))

    def joined(left: Column, right: Column) -> Column:
        return F.shiftleft(left, RIGHT_BITS).bitwiseOR(right)

    parts = F.col("__left"), F.col("__right")
    new = rows.withColumns({"__left": F.shiftright(employee, RIGHT_BITS),
                            "__right": F.col(employee).bitwiseAND(F.lit(RIGHT_MASK))})
    zero = F.lit(0).cast("long"), F.lit(0).cast("long")
    for step in range(4):  # a column for each step, so that each digest is computed once
        new = new.withColumn(("__left", "__right")[step % 2], changed(step, *parts))
        part = changed(step, *zero)
        zero = (zero[0], part) if step % 2 else (part, zero[1])
    # the one number that would become 0 gets what 0 would become
    pseudonym = F.when(joined(*parts) == 0, joined(*zero)).otherwise(joined(*parts))
    return new.withColumn(employee, F.when(is_valid(employee), pseudonym).otherwise(F.col(employee))).select(rows.columns)


def anonymize_exports(spark: SparkSession, base_dir: str, out_dir: str, secret: str) -> DataFrame:
    """Write copies of the four exports in which companies, people and comments have pseudonyms and texts are NULL.

    Equal originals have equal pseudonyms in all tables, so joins still work.
    Whoever has ``secret`` can link the copies to the originals: make it long
    and random, and keep it apart from ``out_dir``.  Output, from the copies:
    company, employee, and the rows of each person in each table.
    """

    def publish(table: str) -> DataFrame:
        raw = read_raw(spark, os.path.join(base_dir, f"{table}.parquet"), table)
        new = {"companyAlias": F.when(F.col("companyAlias").isNotNull(), _keyed(secret, "company", F.col("companyAlias"))),
               "commentId": F.when(F.col("commentId").isNotNull(), _keyed(secret, "comment", F.col("commentId")))
               if "commentId" in raw.columns else None,
               "txt": F.lit(None).cast("string")}
        path = os.path.join(out_dir, table)
        named = with_pseudonyms(raw, secret)
        write_table(named.select(*(new[c].alias(c) if c in new else F.col(c) for c in raw.columns)), path)
        return spark.read.parquet(path).where(is_valid() & F.col("companyAlias").isNotNull()).select(
            F.col("companyAlias").alias("company"), "employee", F.lit(table).alias("its_table"))

    with ThreadPoolExecutor() as pool:
        people = list(pool.map(publish, RAW_TABLES))
    names = {"churn": "n_roster", "votes": "n_votes", "comments": "n_comments", "comment_interactions": "n_reactions"}
    return reduce(DataFrame.unionByName, people).groupBy("company", "employee").agg(
        *(F.count_if(F.col("its_table") == table).alias(name) for table, name in names.items()))


def run_anonymize_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    secret = secrets.token_hex(32)
    write_text(spark, os.path.join(scratch_folder(spark, "anonymize-secret"), "secret"), secret)
    return anonymize_exports(spark, base_dir, scratch_folder(spark, "anonymized"), secret)
