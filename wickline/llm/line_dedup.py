"""Removal of repeated multi-line passages, by content-defined chunking of lines. Built-in functions only.

A rolling hash over the hashes of the last few lines decides where chunks end. A passage is therefore cut in the same
places wherever it stands, and text added before it disturbs only its first chunk.

Chunks are counted by their hash first. A hash that occurs once proves its chunk unique, so only the other chunks travel
to be compared byte by byte. Both steps report just the chunks that stay, and send nothing to the copies of a chunk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.columns import alias_expressions, to_named_columns, struct
from wickline.llm.rows import field, build_row_key, pack_rows, unpack_rows
from wickline.llm.words import WORD_PATTERN
from wickline.runtime import materialize, releasing_shuffles

_CHUNK_HASH = "xxhash64(chunks[n].bytes)"
_REMOVABLE_INDICES_SQL = (
    "filter(sequence(0, size(chunks) - 1), n -> chunks[n].removable)"
)


def _rolling_hash(line: str, window: int) -> str:
    """The cyclic polynomial (Buzhash) of the ``window`` line hashes that end at position ``line``."""
    terms = [f"hashes[{line}]"]
    for back in range(1, window):
        earlier = f"coalesce(get(hashes, {line} - {back}), 0L)"
        terms.append(
            f"(shiftleft({earlier}, {back}) | shiftrightunsigned({earlier}, {64 - back}))"
        )
    return " ^ ".join(terms)


def _bind_expressions(result: str, **steps: str) -> str:
    """``result`` with each step bound to its name in turn. Bound by a lambda, a step is evaluated once per row."""
    for name, step in reversed(steps.items()):
        result = f"transform(array({step}), {name} -> {result})[0]"
    return result


def build_chunks_expr(text: str, window: int, divisor: int) -> str:
    """SQL for the chunks of the expression ``text``: structs of ``bytes``, ``n_lines`` and ``removable``.

    A line is marked where the rolling hash is a multiple of ``divisor``. A chunk ends at the first line of each run
    of marks, unless that would leave a single line at either end of the text. So chunks have two lines or more, on
    average divisor² / (divisor - 1). A chunk is removable if at least two of its lines hold a word.
    """
    if not 0 < window < 64 or divisor < 2:
        raise ValueError("The window must be 1 to 63 lines, and the divisor at least 2")
    ends_here = """CASE WHEN cut IN (0, size(lines)) THEN true WHEN cut IN (1, size(lines) - 1) THEN false
                        ELSE marks[cut - 1] AND NOT marks[cut - 2] END"""
    chunk = f"""named_struct('bytes', array_join(part, '\\n'), 'n_lines', size(part),
                             'removable', size(filter(part, line -> line RLIKE r'{WORD_PATTERN}')) > 1)"""
    return _bind_expressions(
        f"transform(parts, part -> {chunk})",
        lines=f"split(coalesce({text}, ''), '\\n', -1)",
        hashes="transform(lines, line -> xxhash64(line))",
        marks=f"transform(hashes, (own, n) -> pmod({_rolling_hash('n', window)}, {divisor}) = 0)",
        cuts=f"filter(sequence(0, size(lines)), cut -> {ends_here})",
        parts="transform(slice(cuts, 2, size(cuts)), (cut, n) -> slice(lines, cuts[n] + 1, cut - cuts[n]))",
    )


def _find_unique_chunks_by_hash(
    rows: DataFrame, chunks: str, text_column: str
) -> DataFrame:
    """Per document, the ``unique`` places, whose chunk's hash occurs once. It is ``settled`` if it has no others."""
    hashed = struct(
        alias_expressions(hash=_CHUNK_HASH, place="n", among="size(places)")
    )
    listed = _bind_expressions(
        f"transform(places, n -> {hashed})",
        chunks=chunks,
        places=_REMOVABLE_INDICES_SQL,
    )
    return (
        rows.withColumn("text", field(text_column))
        .selectExpr("document.*", f"inline({listed})")
        .groupBy("hash")
        .agg(
            F.count("*").alias("copies"),
            *(
                F.first(name).alias(name)
                for name in ("id", "content", "place", "among")
            ),
        )
        .filter("copies = 1")
        .groupBy(F.struct("id", "content").alias("document"))
        .agg(
            *to_named_columns(
                unique="collect_list(place)", settled="count(*) = max(among)"
            )
        )
    )


def _deduplicate_chunks_by_bytes(
    rows: DataFrame, chunks: str, text_column: str, keep_first: bool
) -> DataFrame:
    """The ``document`` and ``place`` of each chunk that stays although it is not among its row's ``unique`` places."""
    suspect = struct(
        alias_expressions(place="n", sort_prefix=_CHUNK_HASH, bytes="chunks[n].bytes")
    )
    suspects = f"transform(array_except({_REMOVABLE_INDICES_SQL}, coalesce(`unique`, array())), n -> {suspect})"
    # Inside a lambda the row is not pruned to its text, so this join shares its shuffle with the final one.
    text = F.transform(F.array("row"), lambda row: row[text_column])[0]
    groups = (
        rows.filter("settled IS NOT TRUE")
        .withColumn("text", text)
        .selectExpr("document", f"inline({_bind_expressions(suspects, chunks=chunks)})")
        .groupBy("sort_prefix", "bytes")
        .agg(
            F.min(F.struct("document", "place")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    return (groups if keep_first else groups.filter("copies = 1")).select("first.*")


def _deduplicate_document_chunks(
    documents: DataFrame,
    window: int,
    divisor: int,
    keep_first: bool,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Each packed row with the ``rest`` of its text, and counts of what it had and lost."""
    chunks = build_chunks_expr("text", window, divisor)
    rows = pack_rows(documents, document=build_row_key(documents, id_column))
    with releasing_shuffles(documents.sparkSession):
        unique = materialize(_find_unique_chunks_by_hash(rows, chunks, text_column))
    survivors = (
        _deduplicate_chunks_by_bytes(
            rows.join(unique, "document", "left"), chunks, text_column, keep_first
        )
        .union(unique.select("document", F.explode("unique")))
        .groupBy("document")
        .agg(F.collect_list("place").alias("surviving"))
    )
    rest = "array_join(transform(array_except(places, removed), n -> chunks[n].bytes), '\\n')"
    results = alias_expressions(
        rest=f"IF(size(removed) > 0, {rest}, text)",
        emptied="size(removed) = size(chunks)",
        n_chunks="IF(text != '', size(chunks), 0)",
        n_removed_chunks="size(removed)",
        n_removed_lines="aggregate(removed, 0, (total, n) -> total + chunks[n].n_lines)",
    )
    verdict = _bind_expressions(
        struct(results),
        chunks=chunks,
        places="sequence(0, size(chunks) - 1)",
        removed=f"array_except({_REMOVABLE_INDICES_SQL}, coalesce(surviving, array()))",
    )
    joined = rows.join(survivors, "document", "left").withColumn(
        "text", field(text_column)
    )
    return joined.selectExpr("`row`", f"{verdict} AS verdict").select(
        "row", "verdict.*"
    )


def remove_repeated_chunks(
    documents: DataFrame,
    window: int = 2,
    divisor: int = 2,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every document without its repeated chunks, plus ``n_chunks``, ``n_removed_chunks`` and ``n_removed_lines``.

    Chunks are compared by their bytes, so a hash collision removes nothing. Of equal chunks, the one with the smallest
    id and position stays, or none unless ``keep_first``. Each group reports only that survivor, which is a partial
    aggregate: a chunk that a third of the corpus repeats costs one shuffled row per task.

    Null, empty and single-line texts come back unchanged; a text that loses every chunk becomes empty. Work is linear
    in a text's length. A null id sorts first. Identical rows are one document and get the same result, but count as
    repeats unless ``keep_first``. Input columns named like the results are replaced; an empty table stays empty.
    """
    judged = _deduplicate_document_chunks(
        documents, window, divisor, keep_first, id_column, text_column
    )
    return unpack_rows(
        judged,
        "n_chunks",
        "n_removed_chunks",
        "n_removed_lines",
        **{text_column: F.col("rest")},
    )


def without_repeated_chunks(
    documents: DataFrame,
    window: int = 2,
    divisor: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str = "n_chars",
) -> DataFrame:
    """The rows of :func:`remove_repeated_chunks` that keep a line, with just their own columns.

    If there is a ``length_column``, it is set to the characters of each text that changed.
    """
    judged = _deduplicate_document_chunks(
        documents, window, divisor, True, id_column, text_column
    )
    updates = {text_column: F.col("rest")}
    if length_column in documents.columns:
        length = F.length("rest").cast(documents.schema[length_column].dataType)
        updates[length_column] = F.when(
            F.col("n_removed_chunks") > 0, length
        ).otherwise(field(length_column))
    return unpack_rows(judged.filter("NOT emptied"), **updates)
