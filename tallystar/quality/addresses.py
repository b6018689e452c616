"""Parse and repair malformed addresses, using the other addresses as the only reference data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions import text
from tallystar.operators.grouping import count_by
from tallystar.operators.joins import lookup_join, null_safe_join
from tallystar.sources.scratch import materialize, replace_materialized

ADDRESS_PARTS = ("postal_code", "city", "country")

# A postal code is a short string of digits and uppercase letters, with at least one digit.
_POSTAL_CODE_PATTERN = r"\A(?=.*[0-9])[0-9A-Z][0-9A-Z -]{2,9}\z"
# Postal codes that share a prefix of this length belong to the same district.
_DISTRICT_LENGTH = 3
# A value is always treated as a typo if a similar one is at least this many times as frequent.
_DECISIVE_LEAD = 20

# Imputation rules as (target part, lookup keys), most reliable first.
_INFERENCES = (
    ("city", ("postal_code",)),
    ("country", ("postal_code", "city")),
    ("country", ("district", "city")),
    ("country", ("city",)),
    ("country", ("postal_code",)),
    ("postal_code", ("city", "country")),
)


def repair_addresses(customers: DataFrame) -> DataFrame:
    """Return each customer's most likely postal code, city and country.

    Every field that could be the postal code yields a candidate parse, and the one best supported
    by the other addresses is selected. Rare names one edit away from a more frequent name are
    corrected, as are rare postal codes with two transposed digits. Missing parts are imputed from
    addresses that match on the other parts, and names get their most common spelling.

    ``status`` is the most severe that applies of ``sound``, ``tidied``, ``respelled``,
    ``completed`` and ``incomplete``. ``confidence`` is the fraction of comparable addresses that
    agree with the corrected or imputed values, 1 if there are none, and null for an incomplete
    address.
    """
    parsed = customers.select(
        "customer_id", "address", _candidate_parses().alias("readings")
    )
    # Process each distinct list of candidate parses once, weighted by its customer count.
    parse_counts = materialize(count_by(parsed, "readings", name="n"))
    addresses = replace_materialized(
        parse_counts,
        _select_best_parses(parse_counts)
        .withColumns(
            {
                part: text.normalize_text(f"written.{part}")
                for part in ("city", "country")
            }
        )
        .withColumns(
            {"postal_code": F.col("written.postal_code"), "agreement": F.lit(1.0)}
        ),
    )
    district = text.abbreviation("postal_code", _DISTRICT_LENGTH)
    addresses = replace_materialized(
        addresses, _reclassify_cities_as_countries(addresses)
    )
    addresses = replace_materialized(
        addresses, _correct_spelling(addresses, "city", [district, F.col("country")])
    )
    addresses = replace_materialized(
        addresses, _correct_spelling(addresses, "country", [F.col("city")])
    )
    addresses = replace_materialized(
        addresses,
        _fix_transposed_postal_codes(addresses).withColumn("district", district),
    )
    repaired = _restore_spelling(_impute_missing_parts(addresses), addresses)

    is_complete = (
        F.isnotnull("postal_code") & F.isnotnull("city") & F.isnotnull("country")
    )
    canonical_address = F.concat_ws(
        ",", F.substring_index("address", ",", 1), *ADDRESS_PARTS
    )
    status = (
        F.when(~is_complete, "incomplete")
        .when(F.isnotnull("confidence"), "completed")
        .when(F.col("agreement") < 1, "respelled")
        .when(F.col("address") != canonical_address, "tidied")
        .otherwise("sound")
    )
    confidence = F.when(
        is_complete, F.col("agreement") * F.coalesce("confidence", F.lit(1.0))
    )
    return null_safe_join(parsed, repaired, "readings").select(
        "customer_id",
        "address",
        *ADDRESS_PARTS,
        status.alias("status"),
        confidence.alias("confidence"),
    )


def _candidate_parses() -> Column:
    """Return an address's candidate parses, with each part trimmed and missing parts null.

    Each field after the street that is empty or matches the postal code pattern yields a candidate.
    If no field matches, the first candidate uses the non-empty fields as city and country.
    """

    def to_address_struct(values: Column) -> Column:
        part_values = (
            text.null_if_empty(F.get(values, index))
            for index in range(len(ADDRESS_PARTS))
        )
        return F.struct(
            *(
                value.alias(part)
                for value, part in zip(part_values, ADDRESS_PARTS, strict=True)
            )
        )

    def parse_fields(tail: Column) -> Column:
        starts = F.transform(
            tail, lambda f, i: F.when(f.rlike(_POSTAL_CODE_PATTERN) | (f == ""), i + 1)
        )
        parses = F.transform(
            F.array_compact(starts),
            lambda i: to_address_struct(F.slice(tail, i, len(ADDRESS_PARTS))),
        )
        fallback = to_address_struct(F.array_prepend(F.array_remove(tail, ""), ""))
        has_code = F.exists(tail, lambda field: field.rlike(_POSTAL_CODE_PATTERN))
        return F.array_distinct(
            F.when(has_code, parses).otherwise(F.array_prepend(parses, fallback))
        )

    fields = text.fields(F.coalesce("address", F.lit("")), ",")
    after_street = F.when(
        F.array_size(fields) > 1, F.slice(fields, 2, F.array_size(fields))
    )
    tail = F.transform(
        F.coalesce(after_street, fields), lambda f: F.btrim(f, F.lit(' \t\r\n"'))
    )
    return F.transform(F.array(tail), parse_fields)[0]


def _select_best_parses(parse_counts: DataFrame) -> DataFrame:
    """Add ``written``, the candidate parse with the most parts found in unambiguous addresses.

    Ties are broken by the number of parts in the expected format, then by earliest position.
    """
    is_unambiguous = F.array_size("readings") == 1
    unambiguous = parse_counts.where(is_unambiguous).withColumn(
        "written", F.col("readings")[0]
    )
    values = F.array(
        *(text.normalize_text(f"written.{part}") for part in ADDRESS_PARTS)
    )
    exploded_parts = F.posexplode(values).alias("part", "value")
    complete = unambiguous.where(~F.exists(values, F.isnull))
    known_parts = complete.select(exploded_parts, F.lit(1).alias("known")).distinct()

    candidates = parse_counts.where(~is_unambiguous).select(
        "*", F.posexplode("readings").alias("place", "written")
    )
    matches_format = (F.col("part") == 0) == F.upper("value").rlike(
        _POSTAL_CODE_PATTERN
    )
    score = F.struct(
        F.count("known"), F.count_if(matches_format), -F.col("place")
    ).alias("merit")
    best_parses = (
        lookup_join(
            candidates.select("*", exploded_parts),
            known_parts,
            ["part", "value"],
            "left",
        )
        .groupBy("readings", "n", "place", "written")
        .agg(score)
        .groupBy("readings", "n")
        .agg(F.max_by("written", "merit").alias("written"))
    )
    return unambiguous.unionByName(best_parses)


def _reclassify_cities_as_countries(addresses: DataFrame) -> DataFrame:
    """Move ``city`` into a null ``country`` if the name occurs more often as a country."""
    names = addresses.unpivot("n", ["city", "country"], "part", "name")
    signed_count = F.when(F.col("part") == "country", F.col("n")).otherwise(-F.col("n"))
    country_scores = names.groupBy(F.col("name").alias("city")).agg(
        F.sum(signed_count).alias("leaning")
    )
    is_misclassified = F.isnull("country") & F.isnotnull("leaning")
    return (
        lookup_join(
            addresses, country_scores.where(F.col("leaning") > 0), "city", "left"
        )
        .withColumns(
            {
                "city": F.when(~is_misclassified, F.col("city")),
                "country": F.when(is_misclassified, F.col("city")).otherwise(
                    F.col("country")
                ),
            }
        )
        .drop("leaning")
    )


def _correct_spelling(
    addresses: DataFrame, part: str, blocking_keys: list[Column]
) -> DataFrame:
    """Replace a name with a similar, much more frequent one that shares its blocking key.

    Each address uses its first non-null blocking key, or is compared with all names if it has none.

    Two names are similar if deleting at most one letter from each makes them equal (symmetric
    delete), which covers a deletion, insertion, substitution or transposition. Names are indexed
    by their deletion variants and only the most frequent name per variant is kept, which avoids
    pairwise comparison. A more frequent name is more likely to be valid, so replacing it requires
    a higher frequency ratio. If two names each occur once, the longer is preferred, since an
    omitted letter is the most common typo.
    """
    name, name_keys = F.col(part), ["scope", part]
    labels = (
        F.concat(F.lit(f"{priority}:"), key)
        for priority, key in enumerate(blocking_keys)
    )
    scopes = F.array_compact(F.array(*labels, F.lit("anywhere")))
    scoped_names = addresses.where(name.isNotNull()).withColumn(
        "scope", F.explode(scopes)
    )
    name_counts = scoped_names.groupBy(*name_keys).agg(F.sum("n").alias("uses"))
    deletion_hashes = F.transform(
        F.sequence(F.lit(1), F.length(name) + 1),
        lambda pos: F.xxhash64(F.overlay(name, F.lit(""), pos, 1)),
    )
    deletion_index = name_counts.withColumn("form", F.explode(deletion_hashes))
    sort_key = F.struct("uses", F.length(name).alias("length"), part)
    candidates = deletion_index.groupBy("scope", "form").agg(
        F.max(sort_key).alias("rival")
    )
    min_ratio = F.least(2 * F.col("uses"), F.lit(_DECISIVE_LEAD))
    meets_ratio = F.col("rival.uses") >= min_ratio * F.col("uses")
    is_omission = (F.col("uses") == 1) & (F.col("rival.length") > F.length(name))
    typos = lookup_join(deletion_index, candidates, ["scope", "form"]).where(
        meets_ratio | is_omission
    )
    return _apply_corrections(
        addresses.withColumn("scope", scopes[0]), typos, name_keys
    ).drop("scope")


def _fix_transposed_postal_codes(addresses: DataFrame) -> DataFrame:
    """Swap adjacent postal code characters if that gives a far more frequent code in the city."""
    keys = ["city", "country", "postal_code"]
    code = F.col("postal_code")
    code_counts = (
        addresses.dropna(subset=keys).groupBy(*keys).agg(F.sum("n").alias("uses"))
    )
    transpositions = F.transform(
        F.sequence(F.lit(1), F.length(code) - 1),
        lambda pos: F.overlay(code, F.reverse(F.substr(code, pos, F.lit(2))), pos, 2),
    )
    candidates = code_counts.select(
        "city",
        "country",
        F.struct("uses", code).alias("rival"),
        F.explode(transpositions).alias(keys[-1]),
    )
    typos = code_counts.join(candidates, keys).where(
        F.col("rival.uses") >= _DECISIVE_LEAD * F.col("uses")
    )
    return _apply_corrections(addresses, typos, keys)


def _apply_corrections(
    addresses: DataFrame, typos: DataFrame, keys: list[str]
) -> DataFrame:
    """Replace the last column in ``keys`` with its most frequent correction (``rival``), if any."""
    corrections = typos.groupBy(*keys, "uses").agg(F.max("rival").alias("rival"))
    share = F.col("rival.uses") / (F.col("rival.uses") + F.col("uses"))
    updates = {
        keys[-1]: F.coalesce(f"rival.{keys[-1]}", keys[-1]),
        "agreement": F.col("agreement") * F.coalesce(share, F.lit(1.0)),
    }
    return (
        lookup_join(addresses, corrections, keys, "left")
        .withColumns(updates)
        .drop("uses", "rival")
    )


def _impute_missing_parts(addresses: DataFrame) -> DataFrame:
    """Impute missing parts with the group mode; ``confidence`` stays null if none was imputed."""
    reference_df = addresses.dropna(subset=list(ADDRESS_PARTS))
    addresses = addresses.withColumn("confidence", F.lit(None).cast("double"))
    for part, lookup_keys in _INFERENCES:
        value_counts = reference_df.groupBy(*lookup_keys, part).agg(
            F.sum("n").alias("n")
        )
        modes = value_counts.groupBy(*lookup_keys).agg(
            F.min_by(part, F.struct(-F.col("n"), part)).alias("guess"),
            (F.max("n") / F.sum("n")).alias("share"),
        )
        imputed_share = F.when(F.isnull(part), F.col("share"))
        updates = {
            part: F.coalesce(part, "guess"),
            "confidence": F.coalesce(
                imputed_share * F.col("confidence"), imputed_share, "confidence"
            ),
        }
        addresses = (
            lookup_join(addresses, modes, lookup_keys, "left")
            .withColumns(updates)
            .drop("guess", "share")
        )
    return addresses


def _restore_spelling(addresses: DataFrame, source_df: DataFrame) -> DataFrame:
    """Map normalized names to their most common spelling, preferring one that is not all caps."""
    for part in ("city", "country"):
        spellings = (
            source_df.groupBy(F.col(f"written.{part}").alias("spelling"))
            .agg(F.sum("n").alias("n"))
            .withColumn(part, text.normalize_text("spelling"))
            .withColumn("spelling", text.normalize_nfc("spelling"))
        )
        is_uppercase = F.col("spelling") == F.upper("spelling")
        canonical_spellings = spellings.groupBy(part).agg(
            F.min_by("spelling", F.struct(is_uppercase, -F.col("n"), "spelling")).alias(
                "spelling"
            )
        )
        addresses = (
            lookup_join(addresses, canonical_spellings, part, "left")
            .withColumn(part, F.col("spelling"))
            .drop("spelling")
        )
    return addresses
