"""Client entity resolution: dirty client text to a client id.

Sales files name the client by trading name, by a variant of it (case,
spaces, accents, a dropped letter, a legal suffix) or by a client code.
Every distinct raw text is resolved once by the first rule that applies:

* ``null``       the text is a null token                     -> null
* ``code``       normalised text is ``c`` and seven digits    -> upper-cased, unchecked
* ``exact``      equals a normalised master name              -> that client
* ``substring``  contains, or is contained in, a master name  -> lowest such id
* ``similar``    best similarity >= 0.65 (ties: larger name)  -> that client
* ``unresolved`` otherwise                                    -> the raw text itself

Normalising lower-cases and removes every space.  A name held by several
clients resolves to the highest id (exact and similar rules).

The work runs on distinct texts only.  Neither fuzzy rule compares every
value with every master name: substring candidates come from an equi-join
on the rarest character q-gram of the shorter side (a contained string
shares all its q-grams), and similarity candidates from rare pieces of the
value (with u unmatched characters at most, one of u + 1 separate pieces is
found whole in the name).  Both filters are exact: no pair that satisfies a rule
is lost, and every candidate is verified.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.similarity import similarity_from, similarity_ratio
from tendero.functions.text import CLIENT_CODE_PATTERN, is_null_token, normalise_name

SIMILARITY_CUTOFF = 0.65
# Lengths of the pieces by which similar names are looked up.
PIECES = (2, 3, 4)
# Names scored to set the bar of a value that no name is close to.
FIRST_GUESSES = 10
# Accented letters and what is written for them where accents are left out.
ACCENTED, PLAIN = "áàâäãåéèêëíìîïóòôöõúùûüñçý", "aaaaaaeeeeiiiiooooouuuuncy"
# Unmatched characters up to which similar names are looked up by pieces.
NEAR = 6
# Names of one length that a value without pieces meets at a time.
CROWD = 500
# Gram length of the substring index.
QGRAM = 3


def _grams(s: Column) -> Column:
    """Every substring of length 1..QGRAM of ``s`` (with repeats)."""
    return F.flatten(F.transform(
        F.sequence(F.lit(1), F.least(F.lit(QGRAM), F.length(s))),
        lambda n: F.transform(F.sequence(F.lit(1), F.length(s) - n + 1),
                              lambda i: F.substring(s, i, n))))


def master_names(clients: DataFrame) -> DataFrame:
    """One row per normalised master name with its lowest and highest id."""
    return (clients.where(F.col("cliente").isNotNull() & F.col("cliente_id").isNotNull())
            .select(normalise_name(F.col("cliente")).alias("name"), "cliente_id")
            .groupBy("name")
            .agg(F.min("cliente_id").alias("min_id"), F.max("cliente_id").alias("max_id")))


def _rarest_key(strings: DataFrame, key_col: str, grams: DataFrame) -> DataFrame:
    """For each string, its rarest gram of length min(QGRAM, len) by master frequency."""
    freq = grams.groupBy("gram").agg(F.count("*").alias("freq"))
    keyed = (strings
             .select("*", F.explode(F.array_distinct(_grams(F.col(key_col)))).alias("gram"))
             .where(F.length("gram") == F.least(F.lit(QGRAM), F.length(key_col)))
             .join(freq, "gram", "left")
             .withColumn("freq", F.coalesce("freq", F.lit(0))))
    others = [c for c in strings.columns]
    return (keyed.groupBy(*others)
            .agg(F.min_by("gram", F.struct("freq", "gram")).alias("key")))


def substring_matches(values: DataFrame, names: DataFrame) -> DataFrame:
    """Lowest client id among names that contain the value or are contained in it.

    A name that several clients hold stands for the highest of their ids.
    ``values``: (raw_value, norm); ``names``: master_names().
    Returns (raw_value, sub_id).
    """
    spread = values.sparkSession.sparkContext.defaultParallelism * 4
    values, names = values.repartition(spread, "raw_value"), names.repartition(spread, "name")
    master_grams = (names.select("name", "max_id",
                                 F.explode(F.array_distinct(_grams(F.col("name")))).alias("gram")))
    value_grams = (values.select("raw_value", "norm",
                                 F.explode(F.array_distinct(_grams(F.col("norm")))).alias("gram")))
    named = names.where(F.length("name") > 0).select("name", "max_id")

    # master name inside the value: the value holds the name's rarest gram
    name_keys = _rarest_key(named, "name", master_grams)
    inside_value = (name_keys.join(value_grams, name_keys.key == value_grams.gram)
                    .where(F.col("norm").contains(F.col("name")))
                    .select("raw_value", "max_id"))
    # value inside a master name: the name holds the value's rarest gram
    value_keys = _rarest_key(values, "norm", master_grams)
    inside_name = (value_keys.join(master_grams, value_keys.key == master_grams.gram)
                   .where(F.col("name").contains(F.col("norm")))
                   .select("raw_value", "max_id"))
    # an empty master name is contained in every value: one aggregated row
    empty_id = (names.where(F.length("name") == 0).agg(F.min("max_id").alias("e"))
                .withColumn("__k", F.lit(1)))
    matched = inside_value.unionByName(inside_name).groupBy("raw_value").agg(
        F.min("max_id").alias("sub_id"))
    return (values.select("raw_value", F.lit(1).alias("__k"))
            .join(matched, "raw_value", "left")
            .join(F.broadcast(empty_id), "__k", "left")
            .select("raw_value", F.least("sub_id", "e").alias("sub_id"))
            .where(F.col("sub_id").isNotNull()))


def _signature(s: Column, size: int) -> Column:
    """64 bits, of which each substring of ``size`` flips one (each repeat of a letter its own).

    Strings whose substrings differ in n places have signatures that differ in n
    bits at most.
    """
    def bit(i: Column) -> Column:
        part, before = F.substring(s, i, F.lit(size)), F.substring(s, F.lit(1), i)
        if size == 1:
            nth = F.length(before) - F.length(F.replace(before, part, F.lit("")))
            part = F.concat(part, nth.cast("string"))
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(part), F.lit(64)).cast("int"))

    return F.aggregate(F.sequence(F.lit(0), F.length(s) - size + 1), F.lit(0).cast("long"),
                       lambda bits, i: F.when(i > 0, bits.bitwiseXOR(bit(i))).otherwise(bits))


def _pieces(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with every substring of PIECES length of ``text``: size, at, piece."""
    s = F.col(text)
    sized = rows.select("*", F.explode(F.array(*[F.lit(n) for n in PIECES])).alias("size")).where(
        F.length(s) >= F.col("size"))
    return sized.select("*", F.explode(F.sequence(F.lit(1), F.length(s) - F.col("size") + 1)).alias("at")
                        ).withColumn("piece", F.substring(s, F.col("at"), F.col("size")))


def similar_candidates(values: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs that may reach each value's bar: (raw_value, norm, bar, name).

    ``values``: (raw_value, norm, bar), bars above 0; ``names``: (name).  No pair
    whose ratio is at least the value's bar is missing.  With S characters in
    both strings, at most (1 - bar) x S are unmatched, and S is at most 2 x length /
    bar.  Letters that no name has are unmatched anyway and left out.  Each other one
    breaks one of the value's separate pieces at most, so one piece more than that is
    enough, and the rarest are taken.  A piece is looked up together with its distances from
    both ends, which the unmatched characters shift by their number at most.  A value
    with more than NEAR of them, or too short for as many pieces, meets every name of
    a possible length.
    """
    spread = values.sparkSession.sparkContext.defaultParallelism * 4
    alphabet = names.select(F.explode(F.split("name", "")).alias("letter")).agg(
        F.array_join(F.collect_set("letter"), "").alias("alphabet"))

    def without(text: Column, letters: Column) -> Column:
        return F.call_function("translate", text, letters, F.lit(""))

    norm, bar = F.col("norm"), F.col("bar")
    foreign = F.length("norm") - F.length("known")
    values = (values.crossJoin(F.broadcast(alphabet))
              .withColumn("known", without(norm, without(norm, F.col("alphabet")))).drop("alphabet")
              .withColumn("unmatched", F.floor((1 - bar) * 2 * F.length("known") / bar - foreign + 1e-6).cast("int"))
              .where(F.col("unmatched") >= 0).repartition(spread, "raw_value"))

    def signed(rows: DataFrame, text: str, side: str) -> DataFrame:
        s = F.col(text)
        return rows.withColumns({f"{side}_length": F.length(s), f"{side}_letters": _signature(s, 1),
                                 f"{side}_pairs": _signature(s, 2)})

    names = signed(names.select("name"), "name", "n").repartition(spread, "name")
    indexed = _pieces(names, "name").drop("size").withColumn("tail", F.col("n_length") - F.col("at"))
    uses = indexed.groupBy("piece").agg(F.count("*").alias("uses"))

    # separate pieces of one size, the rarest first
    kind = "array<struct<uses:bigint,at:int,piece:string>>"
    chosen = F.aggregate(F.col("pieces"), F.array().cast(kind), lambda taken, p: F.when(
        (F.size(taken) <= F.col("unmatched")) & ~F.exists(taken, lambda t: F.abs(t["at"] - p["at"]) < F.col("size")),
        F.concat(taken, F.array(p))).otherwise(taken))
    options = (_pieces(values.where(F.col("unmatched") <= NEAR).select("raw_value", "known", "unmatched"), "known")
               .join(uses, "piece", "left").groupBy("raw_value", "unmatched", "size")
               .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).cast("bigint").alias("uses"),
                                                         "at", "piece"))).alias("pieces"))
               .withColumn("pieces", chosen).where(F.size("pieces") > F.col("unmatched")))
    cost = F.aggregate("pieces", F.lit(0).cast("bigint"), lambda total, p: total + p["uses"])
    best = options.groupBy("raw_value").agg(F.min_by("pieces", cost).alias("pieces"))

    probing = signed(values, "known", "v").withColumn("foreign", foreign).drop("norm", "known").join(
        best, "raw_value", "left").repartition(spread, "raw_value")
    most = F.col("unmatched")
    near = (probing.where(F.col("pieces").isNotNull()).select("*", F.explode("pieces").alias("p"))
            .select("*", F.explode(F.sequence(-most, most)).alias("before"))
            .select("*", F.explode(F.sequence(F.abs("before") - most, most - F.abs("before"))).alias("after"))
            .withColumns({"piece": F.col("p.piece"), "at": F.col("p.at") + F.col("before"),
                          "tail": F.col("v_length") - F.col("p.at") + F.col("after")})
            .drop("p", "before", "after"))
    # every name of a length: no piece, the length and one of its blocks
    blocks = names.groupBy(F.col("n_length").alias("at")).agg(
        F.ceil(F.count("*") / CROWD).cast("int").alias("blocks"))
    whole = (names.withColumns({"piece": F.lit(""), "at": F.col("n_length")}).join(F.broadcast(blocks), "at")
             .withColumn("tail", F.pmod(F.hash("name"), "blocks")).drop("blocks"))
    wide = (probing.where(F.col("pieces").isNull()).withColumn("piece", F.lit(""))
            .withColumn("at", F.explode(F.sequence(F.col("v_length") - most, F.col("v_length") + most)))
            .join(F.broadcast(blocks), "at")
            .withColumn("tail", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))
    left = (1 - bar) * (F.col("v_length") + F.col("foreign") + F.col("n_length")) - F.col("foreign") + 1e-6

    def differing(what: str) -> Column:
        return F.bit_count(F.col(f"v_{what}").bitwiseXOR(F.col(f"n_{what}")))

    # an unmatched character takes away two pairs of neighbours at most and adds one
    key = ["piece", "at", "tail"]
    met = (near.unionByName(wide).drop("pieces").repartition(spread, *key)
           .join(indexed.unionByName(whole).repartition(spread, *key).hint("shuffle_hash"), key)
           .where((F.abs(F.col("v_length") - F.col("n_length")) <= left)
                  & (differing("letters") <= left) & (differing("pairs") <= 3 * left))
           .select("raw_value", "name").distinct())
    return met.join(values, "raw_value").select("raw_value", "norm", "bar", "name")


def _one_letter_keys(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` by ``key``: ``text`` without accents, whole and with each one letter left out."""
    plain = F.regexp_replace(F.translate(text, ACCENTED, PLAIN), r"\p{M}", "")
    placed = rows.withColumn("plain", plain).select("*", F.explode(F.sequence(F.lit(0), F.length("plain"))).alias("i"))
    i = F.col("i")
    return placed.withColumn("key", F.when(i == 0, F.col("plain")).otherwise(F.concat(
        F.substring("plain", F.lit(1), i - 1), F.substring("plain", i + 1, F.length("plain"))))).drop("plain", "i")


def similar_matches(values: DataFrame, names: DataFrame,
                    pin: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Best similar master name (ratio >= cutoff, ties to the larger name).

    ``values``: (raw_value, norm).  Returns (raw_value, sim_id, score).

    Exact in two passes.  The first scores names that differ from the value in accents
    and a letter, or, where there are none, some that share its rarest 3-grams.
    Its best score raises the value's own bar, so the second pass only meets
    names that could be as good.  Values without a score above the cutoff keep
    the cutoff as their bar.
    """
    pin = pin or _same
    spread = values.sparkSession.sparkContext.defaultParallelism * 4
    vals = values.select("raw_value", "norm").repartition(spread, "raw_value")
    mast = names.select("name").distinct().repartition(spread, "name")

    def score(pairs: DataFrame, bar: Column) -> DataFrame:
        return (pairs.repartition(spread, "raw_value", "name")
                .withColumn("score", similarity_from(F.col("name"), F.col("norm"), bar))
                .where(F.col("score") >= SIMILARITY_CUTOFF))

    def seeds(pairs: DataFrame) -> DataFrame:
        return pin(score(pairs, F.lit(SIMILARITY_CUTOFF)).groupBy("raw_value", "norm").agg(
            F.max_by("name", F.struct("score", "name")).alias("name"), F.max("score").alias("score")))

    close = seeds(_one_letter_keys(vals, "norm").join(_one_letter_keys(mast, "name"), "key")
                  .select("raw_value", "norm", "name").distinct())

    # the others: names that share most of the value's three rarest 3-grams
    grams3 = (mast.select("name", F.explode(F.array_distinct(_grams(F.col("name")))).alias("gram"))
              .where(F.length("gram") == QGRAM))
    freq = grams3.groupBy("gram").agg(F.count("*").alias("freq"))
    vgrams = (vals.join(close, "raw_value", "left_anti")
              .select("raw_value", "norm", F.explode(F.array_distinct(_grams(F.col("norm")))).alias("gram"))
              .where(F.length("gram") == QGRAM).join(freq, "gram"))
    rare = vgrams.withColumn("r", F.row_number().over(
        Window.partitionBy("raw_value").orderBy("freq", "gram"))).where(F.col("r") <= 3)
    shared = rare.join(grams3, "gram").groupBy("raw_value", "norm", "name").agg(F.count("*").alias("shared"))
    distant = seeds(shared.withColumn("r", F.row_number().over(Window.partitionBy("raw_value").orderBy(
        F.desc("shared"), F.abs(F.length("name") - F.length("norm")), "name")))
        .where(F.col("r") <= FIRST_GUESSES).select("raw_value", "norm", "name"))
    # only names with one letter more can be as good as such a name, and all of them were scored
    longer = F.length("name") - F.length("norm") == 1
    missing = F.round((1 - F.col("score")) * (F.length("name") + F.length("norm")))
    settled = close.where(longer & (missing == 1)).select("raw_value", "name", "score")
    barred = pin(vals.join(settled, "raw_value", "left_anti")
                 .join(close.unionByName(distant).select("raw_value", F.col("score").alias("seed")), "raw_value", "left")
                 .select("raw_value", "norm",
                         F.coalesce("seed", F.lit(SIMILARITY_CUTOFF)).alias("bar")))
    best = score(pin(similar_candidates(barred, mast)), F.col("bar")).groupBy("raw_value").agg(
        F.max_by("name", F.struct("score", "name")).alias("name"), F.max("score").alias("score")).unionByName(settled)
    return best.join(names.select("name", F.col("max_id").alias("sim_id")), "name").select(
        "raw_value", "sim_id", "score")


def _same(df: DataFrame) -> DataFrame:
    return df


def resolve_client_texts(raw_values: DataFrame, clients: DataFrame,
                         pin: Callable[[DataFrame], DataFrame] = _same) -> DataFrame:
    """Map each distinct raw client text to (raw_value, cliente_id, rule).

    ``raw_values`` has one column ``raw_value`` (duplicates allowed);
    ``clients`` is the client master (cliente_id, cliente, ...).  ``pin``
    materialises the small intermediate results each later rule reads
    (a checkpoint, for instance), keeping every plan short.
    """
    values = pin(raw_values.where(F.col("raw_value").isNotNull()).distinct()
                 .withColumn("norm", normalise_name(F.col("raw_value"))))
    null_rule = is_null_token(F.col("raw_value"))
    code_rule = F.col("norm").rlike(CLIENT_CODE_PATTERN)
    names = pin(master_names(clients))

    pending = values.where(~null_rule & ~code_rule)
    exact = pin(pending.join(names, pending.norm == names.name)
                .select("raw_value", F.col("max_id").alias("exact_id")))
    after_exact = pending.join(exact, "raw_value", "left_anti")
    sub = pin(substring_matches(after_exact, names))
    after_sub = after_exact.join(sub, "raw_value", "left_anti")
    sim = pin(similar_matches(pin(after_sub), names, pin).select("raw_value", "sim_id"))

    joined = (values.join(exact, "raw_value", "left").join(sub, "raw_value", "left")
              .join(sim, "raw_value", "left"))
    rule = (F.when(null_rule, "null").when(code_rule, "code")
            .when(F.col("exact_id").isNotNull(), "exact")
            .when(F.col("sub_id").isNotNull(), "substring")
            .when(F.col("sim_id").isNotNull(), "similar")
            .otherwise("unresolved"))
    client = (F.when(null_rule, F.lit(None).cast("string"))
              .when(code_rule, F.upper("norm"))
              .otherwise(F.coalesce("exact_id", "sub_id", "sim_id", "raw_value")))
    return joined.select("raw_value", client.alias("cliente_id"), rule.alias("rule"))


def confusable_clients(clients: DataFrame, umbral: float = 0.9,
                       pin: Callable[[DataFrame], DataFrame] = _same) -> DataFrame:
    """Pairs of clients whose normalised names are alike by at least ``umbral`` (above 0).

    ``clients`` has one row per cliente_id.  Likeness can depend on which name
    comes first; the larger value counts.  Distinct names are compared, and only
    then is every name replaced by the clients that hold it.
    """
    held = pin(clients.where(F.col("cliente").isNotNull()).select(
        "cliente_id", "ciudad", normalise_name(F.col("cliente")).alias("name")))
    names = pin(held.select("name").distinct())
    wanted = names.select(F.col("name").alias("raw_value"), F.col("name").alias("norm"),
                          F.lit(umbral).alias("bar"))
    met = similar_candidates(wanted, names).where(F.col("name") != F.col("norm")).select(
        F.least("name", "norm").alias("a"), F.greatest("name", "norm").alias("b")).distinct()
    alike = (met.withColumn("similitud", F.greatest(similarity_ratio(F.col("a"), F.col("b")),
                                                    similarity_ratio(F.col("b"), F.col("a"))))
             .where(F.col("similitud") >= umbral)
             .unionByName(names.select(F.col("name").alias("a"), F.col("name").alias("b"),
                                       F.lit(1.0).alias("similitud"))))
    one, other = (held.select(F.col("name").alias(side), F.col("cliente_id").alias(f"id_{side}"),
                              F.col("ciudad").alias(f"ciudad_{side}")) for side in ("a", "b"))
    return (alike.join(one, "a").join(other, "b")
            .where((F.col("a") != F.col("b")) | (F.col("id_a") < F.col("id_b")))
            .select(F.least("id_a", "id_b").alias("cliente_id_1"), F.greatest("id_a", "id_b").alias("cliente_id_2"),
                    "similitud", F.coalesce(F.col("ciudad_a") == F.col("ciudad_b"), F.lit(False))
                    .alias("misma_ciudad")))
