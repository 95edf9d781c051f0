"""Entity resolution: one canonical funder per funding body, one person per author name.

Both resolvers follow the same plan. The raw rows are first aggregated to
their distinct spellings, so the work grows with the variety of spellings
and not with the row count. Every candidate match is then an equality join
on a derived key. The side that offers keys is aggregated to one row per key
first, with the number of distinct targets holding that key. A spelling is
linked only when exactly one target holds its key, so an ambiguous short
form stays on its own rather than being merged with the wrong body or
person. No step lists all pairs inside a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from participa.functions.text import normalize_text
from participa.operators.network import connected_components
from participa.session import checkpoint_root

# Portuguese articles, prepositions and conjunctions that acronyms leave out.
FUNDER_STOPWORDS = ["A", "AO", "AOS", "AS", "DA", "DAS", "DE", "DO", "DOS", "E", "EM", "NA", "NAS", "NO", "NOS", "O", "OS", "PARA", "POR"]

# Name particles that are neither given names nor the surname.
NAME_PARTICLES = ["DA", "DAS", "DE", "DI", "DO", "DOS", "DU", "E", "Y"]

# Generational suffixes that belong with the surname before them.
NAME_SUFFIXES = ["FILHO", "JR", "JUNIOR", "NETO", "SOBRINHO"]


def _tokens(name: Column) -> Column:
    """Words of the normalized name: letters and digits only, any punctuation a separator."""
    cleaned = F.trim(F.regexp_replace(normalize_text(name), r"[^A-Z0-9]+", " "))
    return F.when(cleaned == "", F.array().cast("array<string>")).otherwise(F.split(cleaned, " "))


# --- funders ----------------------------------------------------------------


def _acronym_variants(words: Column) -> Column:
    """Acronyms a full funder name is commonly written as.

    Each content word gives its initial; a word of at most three characters
    (a state code such as SP) is kept whole. Besides that base form the
    variants drop one word (acronyms often skip a word such as "state") or
    let one word give its first two or three letters (as in a "BIO" ending).
    There are at most 3n + 1 variants for n words, each a plain string.
    """
    initials = F.transform(words, lambda w: F.when(F.length(w) <= 3, w).otherwise(F.substring(w, 1, 1)))
    positions = F.sequence(F.lit(0), F.size(words) - 1)
    base = F.array_join(initials, "")
    dropped = F.transform(positions, lambda i: F.array_join(F.filter(initials, lambda x, j: j != i), ""))
    widened = F.flatten(
        F.transform(
            positions,
            lambda i: F.array(
                *[
                    F.array_join(F.transform(initials, lambda x, j: F.when(j == i, F.substring(F.get(words, j), 1, p)).otherwise(x)), "")
                    for p in (2, 3)
                ]
            ),
        )
    )
    others = F.filter(F.array_distinct(F.concat(F.when(F.size(words) >= 3, dropped).otherwise(F.array().cast("array<string>")), widened)), lambda v: v != base)
    return F.struct(base.alias("base"), others.alias("others"))


def funder_spellings(funders: DataFrame) -> DataFrame:
    """Distinct reported funder names with their row count and derived keys.

    `compact` is the name without accents, case, spaces or punctuation, so
    `FAP-SP`, `FAPSP` and `fap sp` share it. A spelling is acronym-like when
    it is one word or only words of up to three characters (`A.N.F.C.`).
    """
    spellings = funders.groupBy("funder_name").agg(F.count(F.lit(1)).alias("n_rows"))
    words = _tokens(F.col("funder_name"))
    content = F.filter(words, lambda w: ~F.array_contains(F.array(*[F.lit(s) for s in FUNDER_STOPWORDS]), w))
    return (
        spellings.withColumn("words", words)
        .withColumn("content", content)
        .withColumn("compact", F.array_join("words", ""))
        .withColumn("acronym_like", (F.size("words") == 1) | (F.array_max(F.transform("words", lambda w: F.length(w))) <= 3))
        .withColumn("normalized_name", F.array_join("words", " "))
    )


def _acronym_links(spellings: DataFrame) -> DataFrame:
    """Edges from an acronym to the single full name whose acronym it is."""
    full = spellings.where(~F.col("acronym_like") & (F.size("content") >= 2)).select("compact", _acronym_variants(F.col("content")).alias("v")).distinct()
    offered = full.select("compact", F.col("v.base").alias("key"), F.lit(0).alias("rank")).unionByName(
        full.select("compact", F.explode("v.others").alias("key"), F.lit(1).alias("rank"))
    )
    # Per key, only the best-ranked full names count; one row per key.
    by_key = (
        offered.groupBy("key", "rank")
        .agg(F.countDistinct("compact").alias("n_targets"), F.min("compact").alias("target"))
        .groupBy("key")
        .agg(F.min(F.struct("rank", "n_targets", "target")).alias("best"))
    )
    acronyms = spellings.where(F.col("acronym_like") & (F.length("compact") >= 2)).select(F.col("compact").alias("key")).distinct()
    return (
        acronyms.join(by_key, "key")
        .where(F.col("best.n_targets") == 1)
        .select(F.col("key").alias("person_a"), F.col("best.target").alias("person_b"), F.lit("acronym").alias("link"))
    )


def _abbreviation_links(spellings: DataFrame) -> DataFrame:
    """Edges from a name with an abbreviated first word to the single full name it shortens.

    `CIA VALE VERDE` shortens `COMPANHIA VALE VERDE DE ENERGIA`: the first
    word's letters appear in order in the full first word, starting with the
    same letter, and the words after it equal the full name's next words.
    """
    names = spellings.where(~F.col("acronym_like") & (F.size("content") >= 2)).select("compact", "content").distinct()
    head = F.get(F.col("content"), 0)
    initial = F.substring(head, 1, 1)
    ends = F.sequence(F.lit(2), F.size("content"))
    offered = names.select(
        "compact",
        head.alias("long_head"),
        F.explode(F.transform(ends, lambda n: F.concat_ws("|", initial, F.array_join(F.slice(F.col("content"), 2, n - 1), " ")))).alias("key"),
    )
    by_key = offered.groupBy("key", "long_head").agg(F.countDistinct("compact").alias("n_targets"), F.min("compact").alias("target"))
    short = names.select(
        F.col("compact").alias("short"),
        head.alias("short_head"),
        F.concat_ws("|", initial, F.array_join(F.slice(F.col("content"), 2, F.size("content") - 1), " ")).alias("key"),
    )
    pattern = F.concat(F.lit("^"), F.array_join(F.split(F.col("short_head"), ""), ".*"))
    candidates = short.join(by_key, "key").where(
        (F.length("short_head") < F.length("long_head")) & F.regexp_like(F.col("long_head"), pattern)
    )
    unique = candidates.groupBy("short").agg(F.sum("n_targets").alias("n_targets"), F.min("target").alias("target"))
    return unique.where(F.col("n_targets") == 1).select(
        F.col("short").alias("person_a"), F.col("target").alias("person_b"), F.lit("abbreviation").alias("link")
    )


def canonical_funders(funders: DataFrame) -> DataFrame:
    """Every reported funder spelling with the canonical funder it names.

    Spellings that differ only in case, accents, spacing or punctuation share
    a compact key. Acronyms and names with an abbreviated first word are
    linked to a full name when exactly one full name fits; connected
    components over these links give the funder. The canonical name is the
    most reported full spelling of the funder, the canonical acronym its most
    reported acronym-like spelling. Names without a letter or digit get no
    funder.
    """
    spellings = funder_spellings(funders).cache()
    keyed = spellings.where(F.length("compact") > 0)
    links = _acronym_links(keyed).unionByName(_abbreviation_links(keyed))
    nodes = keyed.select(F.col("compact").alias("person_key")).distinct()
    components = connected_components(nodes, links.select("person_a", "person_b"))
    link_kind = links.groupBy(F.col("person_a").alias("compact")).agg(F.min("link").alias("linked_by"))
    labeled = spellings.join(components.select(F.col("person_key").alias("compact"), F.col("component").alias("funder_id")), "compact", "left")
    full_pick = (
        labeled.where(~F.col("acronym_like") & F.col("funder_id").isNotNull())
        .groupBy("funder_id")
        .agg(F.max_by(F.trim("funder_name"), F.struct("n_rows", "normalized_name", "funder_name")).alias("canonical_name"))
    )
    acronym_pick = (
        labeled.where(F.col("acronym_like") & F.col("funder_id").isNotNull())
        .groupBy("funder_id", "compact")
        .agg(F.sum("n_rows").alias("n"))
        .groupBy("funder_id")
        .agg(F.max_by("compact", F.struct("n", F.col("compact"))).alias("canonical_acronym"))
    )
    sizes = labeled.where(F.col("funder_id").isNotNull()).groupBy("funder_id").agg(
        F.count(F.lit(1)).alias("n_spellings"), F.sum("n_rows").alias("funder_rows")
    )
    return (
        labeled.join(full_pick, "funder_id", "left")
        .join(acronym_pick, "funder_id", "left")
        .join(sizes, "funder_id", "left")
        .join(link_kind, "compact", "left")
        .select(
            "funder_name",
            "normalized_name",
            "n_rows",
            "funder_id",
            F.coalesce("canonical_name", "canonical_acronym").alias("canonical_name"),
            "canonical_acronym",
            F.when(F.col("funder_id").isNotNull(), F.coalesce("linked_by", F.lit("spelling"))).alias("linked_by"),
            "n_spellings",
            "funder_rows",
        )
    )


# --- authors ----------------------------------------------------------------


def parse_author_names(names: DataFrame, column: str = "author_name") -> DataFrame:
    """Add `surname` and `given` (an array) parsed from the name in `column`.

    `SURNAME, Given Names` puts the surname before the comma. Otherwise the
    last word is the surname, with a generational suffix (`Filho`, `Junior`)
    kept together with the word before it. Particles such as `de` or `dos`
    are dropped; initials stay as one-letter given names. The name is
    normalized once, in its own projection, and split from there.
    """
    particles = F.array(*[F.lit(p) for p in NAME_PARTICLES])
    suffixes = F.array(*[F.lit(s) for s in NAME_SUFFIXES])

    def words(text: Column) -> Column:
        cleaned = F.trim(F.regexp_replace(text, r"[^A-Z0-9]+", " "))
        split = F.when(cleaned == "", F.array().cast("array<string>")).otherwise(F.split(cleaned, " "))
        return F.filter(split, lambda w: ~F.array_contains(particles, w))

    normalized = names.withColumn("_normalized", normalize_text(F.col(column)))
    pieces = normalized.select(
        "*",
        F.coalesce(F.col("_normalized").contains(","), F.lit(False)).alias("_has_comma"),
        words(F.substring_index("_normalized", ",", 1)).alias("_before"),
        words(F.substring_index("_normalized", ",", -1)).alias("_after"),
        words(F.col("_normalized")).alias("_plain"),
    )
    n = F.size("_plain")
    cut = F.when((n >= 3) & F.array_contains(suffixes, F.get(F.col("_plain"), n - 1)), n - 2).otherwise(n - 1)
    surname = F.when(F.col("_has_comma"), F.array_join("_before", " ")).otherwise(F.when(n > 0, F.array_join(F.slice("_plain", cut + 1, 2), " ")))
    given = F.when(F.col("_has_comma"), F.col("_after")).otherwise(
        F.when(cut > 0, F.slice("_plain", F.lit(1), cut)).otherwise(F.array().cast("array<string>"))
    )
    return pieces.select(
        *[c for c in names.columns],
        F.when(surname != "", surname).alias("surname"),
        given.alias("given"),
    )


def _form_keys(given: Column) -> Column:
    """Keys a name form can be found by: prefixes of its full given names and of their initials.

    `#JL` stands for the initials J and L; `JUANIA LHOY` for those full names.
    Full-name prefixes stop at the first initial, so `Maria C. Souza` offers
    `MARIA` but not `MARIA C`. Every form offers all initial prefixes, so
    `VEZUIM, J.L.` finds `Juania Lhoy Vezuim`.
    """
    initials = F.transform(given, lambda w: F.substring(w, 1, 1))
    first_initial = F.array_position(F.transform(given, lambda w: F.length(w) < 2), True)
    leading_full = F.when(first_initial == 0, F.size(given)).otherwise(first_initial - 1)
    full = F.transform(F.sequence(F.lit(1), F.greatest(leading_full, F.lit(1))), lambda n: F.array_join(F.slice(given, 1, n), " "))
    short = F.transform(F.sequence(F.lit(1), F.greatest(F.size(given), F.lit(1))), lambda n: F.concat(F.lit("#"), F.array_join(F.slice(initials, 1, n), "")))
    return F.when(F.size(given) == 0, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.concat(F.when(leading_full >= 1, full).otherwise(F.array().cast("array<string>")), short))
    )


def _lookup_key(given: Column) -> Column:
    """The one key a name form is looked up by: its full given names, else its initials."""
    all_full = F.forall(given, lambda w: F.length(w) >= 2)
    initials = F.concat(F.lit("#"), F.array_join(F.transform(given, lambda w: F.substring(w, 1, 1)), ""))
    return F.when(F.size(given) == 0, F.lit(None)).when(all_full, F.array_join(given, " ")).otherwise(initials)


def disambiguate_authors(authors: DataFrame) -> DataFrame:
    """Resolve every author row without a person id to a person.

    1. Persons with an id offer every key of every name form they were
       reported under, keyed by surname. An id-less form whose lookup key is
       held by exactly one person gets that person (`known`).
    2. When several persons hold the key, one of them reporting through the
       same program settles it (`known_in_program`).
    3. The rest are grouped among themselves: a form that is a shorter or
       initialed version of exactly one fuller unresolved form joins it
       (`new_person`), otherwise it is a person of its own.

    Returns every id-less author row with `resolved_person` (the person id in
    decimal or `N:` and a name), `person_id` when a known person was found,
    the parsed surname and given names, and how it was resolved.
    """
    # Names are parsed once per distinct spelling, then joined back to the rows.
    # The checkpoint stores the parsed spellings in the session's checkpoint
    # folder, so later steps read the parsed columns instead of re-deriving them.
    checkpoint_root(authors.sparkSession)
    spellings = parse_author_names(authors.where(F.col("author_name").isNotNull()).select("author_name").distinct()).checkpoint()
    # Persons with an id contribute each (person, program, spelling) once; only
    # the id-less rows are joined to the parsed names row by row.
    known = (
        authors.where(F.col("person_id").isNotNull() & F.col("author_name").isNotNull())
        .select("person_id", "program_id", "author_name")
        .distinct()
        .join(spellings, "author_name")
        .where(F.col("surname").isNotNull())
        .select("person_id", "program_id", "surname", "given")
        .distinct()
    )
    known_keys = known.select("person_id", "program_id", "surname", F.explode(_form_keys(F.col("given"))).alias("key"))
    by_key = known_keys.groupBy("surname", "key").agg(F.countDistinct("person_id").alias("n_persons"), F.min("person_id").alias("match"))
    by_key_program = known_keys.groupBy("surname", "key", "program_id").agg(
        F.countDistinct("person_id").alias("n_in_program"), F.min("person_id").alias("match_in_program")
    )

    # A name form is a surname with its given names; `form` names it uniquely.
    form_id = F.concat_ws("|", F.col("surname"), F.array_join(F.col("given"), " "))
    open_rows = authors.where(F.col("person_id").isNull()).join(spellings, "author_name", "left").withColumn("key", _lookup_key(F.col("given"))).withColumn(
        "form", F.when(F.col("surname").isNotNull() & F.col("key").isNotNull(), form_id)
    )
    forms = open_rows.where(F.col("form").isNotNull()).select("form", "surname", "given", "key").distinct()
    to_known = forms.join(by_key, ["surname", "key"], "left").select(
        "form", "surname", "given", "key", F.when(F.col("n_persons") == 1, F.col("match")).alias("known_person")
    )

    # Forms no single known person holds are grouped among themselves: a form
    # whose key only it offers is the fullest of its kind; any other form
    # joins the one fullest form that offers its key, if there is exactly one.
    unresolved = to_known.where(F.col("known_person").isNull()).select("form", "surname", "key", "given")
    offers = unresolved.select("form", "surname", "key", F.explode(_form_keys(F.col("given"))).alias("offered"))
    holders = offers.groupBy("surname", "offered").agg(F.countDistinct("form").alias("n_forms"))
    fullest = (
        offers.where(F.col("offered") == F.col("key"))
        .join(holders, ["surname", "offered"])
        .select("form", "surname", "key", (F.col("n_forms") == 1).alias("is_fullest"))
    )
    fullest_offers = offers.join(fullest.where("is_fullest").select("form"), "form", "left_semi")
    anchors = fullest_offers.groupBy("surname", F.col("offered").alias("key")).agg(
        F.countDistinct("form").alias("n_anchors"), F.min("form").alias("anchor")
    )
    grouped = fullest.join(anchors, ["surname", "key"], "left").select(
        "form", F.when(F.col("is_fullest") | F.coalesce(F.col("n_anchors") != 1, F.lit(True)), F.col("form")).otherwise(F.col("anchor")).alias("anchor")
    )
    resolved_forms = to_known.join(grouped, "form", "left").select("form", "known_person", "anchor")

    rows = open_rows.join(resolved_forms, "form", "left").join(
        by_key_program.where(F.col("n_in_program") == 1).select("surname", "key", "program_id", "match_in_program"),
        ["surname", "key", "program_id"],
        "left",
    )
    person = F.coalesce(F.col("known_person"), F.col("match_in_program"))
    new_label = F.concat(F.lit("N:"), F.regexp_replace(F.regexp_replace(F.col("anchor"), r"^([^|]*)\|(.*)$", "$2 $1"), "^ ", ""))
    method = (
        F.when(F.col("known_person").isNotNull(), F.lit("known"))
        .when(F.col("match_in_program").isNotNull(), F.lit("known_in_program"))
        .when(F.col("anchor").isNotNull(), F.lit("new_person"))
        .when(F.col("author_name").isNull(), F.lit("no_name"))
        .otherwise(F.lit("unparsed"))
    )
    return rows.select(
        "production_id",
        "author_order",
        "author_name",
        "program_id",
        "year",
        "extracted_at",
        "surname",
        F.col("given").alias("given_names"),
        person.alias("person_id"),
        F.coalesce(person.cast("string"), F.when(F.col("anchor").isNotNull(), new_label)).alias("resolved_person"),
        method.alias("method"),
    )


def funding_by_canonical_funder(funders: DataFrame, canonical: DataFrame) -> DataFrame:
    """Distinct projects, programs, institutions and spellings per canonical funder.

    `funders` are funding links (any spelling of `funder_name`, cleaned or
    raw); `canonical` is the output of `canonical_funders`. Both sides meet
    on the compact key, which cleaning leaves unchanged, so the map has one
    row per compact spelling. Links whose name has no letter or digit fall
    in the group with a NULL funder.
    """
    compact = F.array_join(_tokens(F.col("funder_name")), "")
    mapping = (
        canonical.where(F.col("funder_id").isNotNull())
        .select(compact.alias("compact"), "funder_id", "canonical_name", "canonical_acronym")
        .distinct()
    )
    keyed = funders.withColumn("compact", compact).join(mapping, "compact", "left")
    return keyed.groupBy("funder_id", "canonical_name", "canonical_acronym").agg(
        F.count_distinct("program_id", "project_id").cast("bigint").alias("n_projects"),
        F.count_distinct("program_id").cast("bigint").alias("n_programs"),
        F.count_distinct("institution").cast("bigint").alias("n_institutions"),
        F.count_distinct("funder_name").cast("bigint").alias("n_spellings"),
        F.count(F.lit(1)).cast("bigint").alias("n_links"),
    )
