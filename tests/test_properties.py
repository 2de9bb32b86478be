"""Properties: leaf accounts equal the brute-force prefix test, results do not depend on the
number of partitions, and normalisation is idempotent."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import assert_same
from quarterbook.functions.keys import integer_text
from quarterbook.operators import ledger
from quarterbook.plans import ledger_jobs as lj
from quarterbook.plans import warehouse_jobs as wj

codes = st.lists(st.tuples(st.integers(1, 3), st.text(alphabet="0124", min_size=1, max_size=5)),
                 min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(codes)
def test_leaf_and_ancestry_equal_brute_force(spark, pairs):
    rows = [(m, i, None, "1", c, "x", None, "1") for i, (m, c) in enumerate(pairs)]
    lines = spark.createDataFrame(rows, "member_id bigint, line_no int, data string, reg_ans string, "
                                        "cd_conta_contabil string, descricao string, vl_saldo_inicial string, "
                                        "vl_saldo_final string")
    sets = {}
    for m, c in pairs:
        sets.setdefault(m, set()).add(c)
    expected = [(m, c) for m, cs in sets.items() for c in cs if not any(o != c and o.startswith(c) for o in cs)]
    assert_same([tuple(r) for r in ledger.leaf_accounts(lines).collect()], expected)
    anc = []
    for m, cs in sets.items():
        for c in cs:
            pre = [o for o in cs if o != c and c.startswith(o)]
            anc.append((m, c, max(pre, key=len) if pre else None, len(pre)))
    assert_same([tuple(r) for r in ledger.account_ancestry(lines).collect()], anc)


def test_results_do_not_depend_on_partition_count(spark, data_root):
    base = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append([[tuple(r) for r in job(spark, base).collect()]
                        for job in (lj.leaf_accounts, lj.amount_normalize, wj.state_totals, wj.above_average_operators)])
    spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(*results):
        assert_same(a, b)


def test_tax_id_normalize_is_idempotent(spark, data_root):
    reg = spark.read.parquet(f"{data_root}/odd/operator_registry.parquet")
    once = reg.select(integer_text(F.col("cnpj")).alias("t"))
    twice = once.select(integer_text(F.col("t")).alias("t"))
    assert_same([tuple(r) for r in once.collect()], [tuple(r) for r in twice.collect()])


def _python_cnpj_valid(text):
    d = "".join(ch for ch in text if ch in "0123456789")
    if len(d) != 14 or len(set(d)) == 1:
        return False
    for n in (12, 13):
        r = sum(int(d[i - 1]) * ((n - i) % 8 + 2) for i in range(1, n + 1)) % 11
        if int(d[n]) != (0 if r < 2 else 11 - r):
            return False
    return True


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789./- ", min_size=0, max_size=20), min_size=1, max_size=200))
def test_tax_id_check_equals_python(spark, texts):
    from quarterbook.functions.keys import tax_id_valid
    import random
    # Also include made-up ids with correct check digits, which random text rarely hits.
    rng = random.Random(len(texts))
    for _ in range(50):
        base = "".join(rng.choice("0123456789") for _ in range(12))
        for n in (12, 13):
            r = sum(int(base[i - 1]) * ((n - i) % 8 + 2) for i in range(1, n + 1)) % 11
            base += str(0 if r < 2 else 11 - r)
        texts.append(base)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tax_id_valid(F.col("t"))).collect()]
    assert got == [_python_cnpj_valid(t) for t in texts]


def test_distributed_rank_equals_row_number(spark):
    from pyspark.sql import Window
    from quarterbook.operators.ranking import dense_order_rank
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        df = spark.range(5000).select((F.col("id") * 7919 % 1000).alias("a"), F.col("id").alias("b"))
        order = [F.col("a").desc(), F.col("b").asc()]
        got = {(r.a, r.b): r.rank for r in dense_order_rank(df, order).collect()}
        want = {(r.a, r.b): r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
        assert got == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
