"""Grammar rules of sequences: frequent neighbours become one symbol, again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.session import checkpoint_dir

FIRST = 0xF0000  # private-use code points: one for each name or rule


def sequence_grammar(sequences: DataFrame, column: str, min_count: int, max_rules: int = 500) -> tuple[DataFrame, DataFrame]:
    """Rules ``rule`` = ``left`` ``right``, and each distinct sequence written with them.

    Each round replaces the most frequent pair of neighbours in all sequences at once, and with it the next ones that share
    no symbol with a pair before them. It ends when no pair occurs ``min_count`` times. Rules are named ``#1``, ``#2``, ...; replacing
    them by their sides until none is left gives back every sequence. The first result has ``uses``, how often the pair was
    replaced, and ``expansion``, the names it stands for; the second ``sequence``, ``rows`` (how often it occurs) and ``symbols``.
    Nulls and empty sequences are left out. Different names and rules together may be some 60,000.
    """
    spark = sequences.sparkSession
    checkpoint_dir(spark)
    own = sequences.select(F.col(column).alias("sequence")).where("size(sequence) > 0").groupBy("sequence").agg(F.count("*").alias("rows"))
    own = own.checkpoint()
    names = sorted(r[0] for r in own.select(F.explode("sequence")).distinct().collect())
    symbols = {name: chr(FIRST + i) for i, name in enumerate(names)}
    code = F.create_map(*[F.lit(x) for pair in symbols.items() for x in pair]) if names else F.create_map(F.lit(""), F.lit(""))
    state = own.withColumn("text", F.array_join(F.transform("sequence", lambda x: F.element_at(code, x)), "")).checkpoint()
    meaning, expansion, rules = {v: k for k, v in symbols.items()}, {v: [k] for k, v in symbols.items()}, []
    while len(rules) < max_rules:
        letters = F.split("text", "")
        count = F.greatest(F.size(letters) - 1, F.lit(0))
        pairs = F.zip_with(F.slice(letters, 1, count), F.slice(letters, 2, count), lambda a, b: F.concat(a, b))
        found = state.select("rows", F.explode(pairs).alias("pair")).groupBy("pair").agg(F.sum("rows").alias("n")).where(F.col("n") >= min_count)
        taken, chosen = set(), []
        for r in found.orderBy(F.desc("n"), "pair").limit(max_rules).collect():
            if not taken & set(r["pair"]):
                taken |= set(r["pair"])
                chosen.append(r["pair"])
        if not chosen:
            break
        text, used = F.col("text"), []
        for pair in chosen[: max_rules - len(rules)]:
            symbol = chr(FIRST + len(meaning))
            text = F.replace(text, F.lit(pair), F.lit(symbol))
            meaning[symbol], expansion[symbol] = f"#{len(rules) + 1}", expansion[pair[0]] + expansion[pair[1]]
            rules.append((meaning[symbol], meaning[pair[0]], meaning[pair[1]], expansion[symbol], symbol))
            used.append(symbol)
        state = state.withColumn("text", text).checkpoint()
        uses = [F.sum(F.col("rows") * (F.length("text") - F.length(F.replace("text", F.lit(s), F.lit(""))))) for s in used]
        for i, n in enumerate(state.agg(*uses).first(), len(rules) - len(used)):
            rules[i] = (*rules[i][:4], int(n))
    back = F.create_map(*[F.lit(x) for pair in meaning.items() for x in pair]) if meaning else code
    written = state.select("sequence", "rows", F.transform(F.split("text", ""), lambda s: F.element_at(back, s)).alias("symbols"))
    return spark.createDataFrame(rules, "rule string, left string, right string, expansion array<string>, uses long"), written
