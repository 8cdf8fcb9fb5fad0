"""Learned estimates over the warehouse, trained and applied with Spark ML on the cluster.

* ``predict_cancellation``: logistic regression on one-hot contract, vehicle,
  member, installer and logistics attributes; probability of cancellation.
* ``predict_install_days``: days from delivery to installation, estimated by
  the median of past installs in the most specific segment with enough
  history (installer and vehicle class, then installer, then state, then all);
  the median minimises absolute error, and each level is one grouped
  aggregate.
* ``infer_brand_from_model``: multinomial naive Bayes over the words of the
  model text and the dictionary keywords it contains.

Held-out rows are chosen by a rule on the key (so the split is stable and
needs no random state), never used in training, and returned for scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.functions import alphanumeric_key, days_between, plate, up
from fleetmart.operators.dedup import keep_latest
from fleetmart.operators.joins import broadcast_if_small
from fleetmart.operators.keywords import match_keywords
from fleetmart.plans.gold import CANCELLED, LIVE
from fleetmart.plans.silver import PLACEHOLDER_BRANDS
from fleetmart.sources.warehouse import Warehouse


def _one_per_installation(fact: DataFrame) -> DataFrame:
    """One fact row per non-NULL installation key: the latest contract load, then the smallest values."""
    keyed = fact.where(F.col("id_instalacao").isNotNull())
    order = [F.col("ingested_at").desc()] + [F.col(c).asc_nulls_first() for c in fact.columns
                                             if c not in ("ingested_at", "id_instalacao")]
    w = Window.partitionBy("id_instalacao").orderBy(*order)
    return keyed.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def _held_out(key: str, suffix: str) -> F.Column:
    return F.col(key).endswith(suffix)


# ---------------------------------------------------------------- cancellation

CANCELLATION_CATEGORIES = ["status_instalacao", "status_envio", "termo_assinado", "uf_entrega", "linha_veiculo",
                           "marca", "id_instalador", "ano_contrato", "mes_contrato", "uf_membro"]
CANCELLATION_NUMBERS = ["valor_fipe", "valor_instalacao", "dias_transporte", "dias_instalacao"]


def predict_cancellation(fact: DataFrame, dim_veiculos: DataFrame, dim_associados: DataFrame,
                         held_out_suffix: str = "f") -> DataFrame:
    """Probability that a live or cancelled contract is cancelled, for every labelled installation.

    The label comes from the contract status; features never read the status
    or the contract load time.
    """
    examples = _one_per_installation(fact).where(F.col("status_contrato").isin(*LIVE, CANCELLED))
    vehicles = dim_veiculos.select(F.col("id_veiculo").alias("_v"), "marca", "linha_veiculo", "valor_fipe")
    vehicles = keep_latest(vehicles.withColumn("_t", F.lit(0)), ["_v"], time="_t").drop("_t")
    members = dim_associados.select(F.col("id_associado").alias("_a"), F.col("UF").alias("uf_membro"))
    rows = (examples.join(vehicles, F.col("id_veiculo") == F.col("_v"), "left")
            .join(members, F.col("id_associado") == F.col("_a"), "left")
            .select("id_instalacao",
                    (F.col("status_contrato") == CANCELLED).cast("double").alias("label"),
                    *[F.col(c) for c in ("status_instalacao", "status_envio", "termo_assinado", "uf_entrega",
                                         "linha_veiculo", "marca", "id_instalador", "uf_membro")],
                    F.year("data_contrato").cast("string").alias("ano_contrato"),
                    F.month("data_contrato").cast("string").alias("mes_contrato"),
                    F.col("valor_fipe").cast("double").alias("valor_fipe"),
                    F.col("valor_instalacao").cast("double").alias("valor_instalacao"),
                    days_between("data_envio", "data_entrega").cast("double").alias("dias_transporte"),
                    days_between("data_entrega", "data_instalacao").cast("double").alias("dias_instalacao")))
    filled = rows
    for c in CANCELLATION_CATEGORIES:
        filled = filled.withColumn(c, F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit("?")).otherwise(F.col(c)))
    for c in CANCELLATION_NUMBERS:
        filled = filled.withColumn(f"{c}_nulo", F.col(c).isNull().cast("double"))
    filled = filled.fillna(0.0, subset=CANCELLATION_NUMBERS)
    filled = filled.withColumn("valor_fipe", F.log1p(F.greatest(F.col("valor_fipe"), F.lit(0.0))))
    # Stored, because the steps of the fit and the scores each read them.
    filled = Warehouse.for_run(fact.sparkSession, "cancellation").write(filled, "silver", "exemplos")

    indexer = StringIndexer(inputCols=CANCELLATION_CATEGORIES, handleInvalid="keep",
                            outputCols=[f"{c}_i" for c in CANCELLATION_CATEGORIES])
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CANCELLATION_CATEGORIES],
                            outputCols=[f"{c}_v" for c in CANCELLATION_CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_v" for c in CANCELLATION_CATEGORIES] + CANCELLATION_NUMBERS
        + [f"{c}_nulo" for c in CANCELLATION_NUMBERS], outputCol="features")
    model = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0)
    train = filled.where(~_held_out("id_instalacao", held_out_suffix))
    fitted = Pipeline(stages=[indexer, encoder, assembler, model]).fit(train)
    scored = fitted.transform(filled)
    return scored.select(
        "id_instalacao",
        F.when(_held_out("id_instalacao", held_out_suffix), F.lit("TESTE")).otherwise(F.lit("TREINO")).alias("amostra"),
        vector_to_array("probability")[1].alias("probabilidade"))


# ---------------------------------------------------------------- install days

def predict_install_days(fact: DataFrame, dim_veiculos: DataFrame, min_history: int = 20,
                         held_out_suffix: str = "f") -> DataFrame:
    """Days from delivery to installation for finished installs (train and test) and waiting trackers.

    Each example gets the median target of its most specific segment with at
    least ``min_history`` training installs.
    """
    vehicles = dim_veiculos.select(F.col("id_veiculo").alias("_v"), "linha_veiculo")
    vehicles = keep_latest(vehicles.withColumn("_t", F.lit(0)), ["_v"], time="_t").drop("_t")
    examples = (_one_per_installation(fact)
                .join(vehicles, F.col("id_veiculo") == F.col("_v"), "left")
                .withColumn("y", days_between("data_entrega", "data_instalacao").cast("double")))
    has_target = ((F.col("status_instalacao") == "INSTALADO") & F.col("data_entrega").isNotNull()
                  & F.col("data_instalacao").isNotNull())
    waiting = (F.col("status_envio") == "ENTREGUE") & (F.col("status_instalacao") == "PENDENTE")
    examples = examples.withColumn(
        "amostra", F.when(has_target & _held_out("id_instalacao", held_out_suffix), F.lit("TESTE"))
        .when(has_target, F.lit("TREINO")).when(waiting, F.lit("PENDENTE")))
    examples = examples.where(F.col("amostra").isNotNull())
    train = examples.where(F.col("amostra") == "TREINO")

    levels = [["id_instalador", "linha_veiculo"], ["id_instalador"], ["uf_entrega"]]
    prediction = None
    for i, keys in enumerate(levels):
        medians = (train.groupBy(*keys)
                   .agg(F.percentile_approx("y", 0.5, 10000).cast("double").alias(f"_m{i}"),
                        F.count(F.lit(1)).alias(f"_n{i}"))
                   .where(F.col(f"_n{i}") >= min_history)
                   .select(*[F.col(k).alias(f"_k{i}_{k}") for k in keys], f"_m{i}"))
        cond = F.lit(True)
        for k in keys:
            cond = cond & examples[k].eqNullSafe(medians[f"_k{i}_{k}"])
        examples = examples.join(medians, cond, "left")
        level = F.col(f"_m{i}")
        prediction = level if prediction is None else F.coalesce(prediction, level)
    # The overall median is one number, the last fallback.
    overall = train.agg(F.percentile_approx("y", 0.5, 10000).cast("double")).first()[0]
    prediction = F.coalesce(prediction, F.lit(overall).cast("double"))
    return examples.select("id_instalacao", "amostra",
                           F.greatest(F.coalesce(prediction, F.lit(0.0)), F.lit(0.0)).alias("dias_previstos"))


# ---------------------------------------------------------------- brand from model text

def infer_brand_from_model(associados: DataFrame, ref_marcas: DataFrame, held_out_suffix: str = "7") -> DataFrame:
    """Predict the brand of vehicles whose declared brand is missing or a placeholder, from the model text.

    Vehicles are the latest contract row per cleaned plate. Training uses
    vehicles whose declared brand is a dictionary brand; those whose plate
    ends in ``held_out_suffix`` are held out and scored.
    """
    brands = (ref_marcas.where(F.col("marca_normalizada").isNotNull())
              .select(up("marca_normalizada").alias("b")).distinct())
    keyed = associados.withColumn("_p", plate("placa")).where(F.col("_p").isNotNull() & (F.col("_p") != ""))
    vehicles = keep_latest(keyed, ["_p"], derived=["_p"]).select(
        F.col("_p").alias("placa"), up("marca").alias("b"), F.col("modelo"))
    # 'OUTROS' is a dictionary brand but also a placeholder: it is predicted for, never learned from.
    labelled = vehicles.join(broadcast_if_small(brands), "b", "left_semi").where(~F.col("b").isin(*PLACEHOLDER_BRANDS))
    targets = vehicles.where((F.col("b").isNull() | F.col("b").isin("", *PLACEHOLDER_BRANDS))
                             & F.col("modelo").isNotNull())
    rows = (labelled.withColumn("amostra", F.when(_held_out("placa", held_out_suffix), F.lit("TESTE"))
                                .otherwise(F.lit("TREINO")))
            .unionByName(targets.withColumn("amostra", F.lit("ALVO"))))

    # Words of the model text plus every dictionary keyword it contains.
    texts = rows.withColumn("_km", alphanumeric_key("modelo"))
    entries = ref_marcas.select(alphanumeric_key("palavra_chave").alias("_kw")).where(
        F.col("_kw").isNotNull() & (F.col("_kw") != "")).distinct()
    hits = (match_keywords(texts.select("_km").distinct(), "_km", entries, "_kw")
            .where(F.col("_kw").isNotNull())
            .groupBy("_km").agg(F.collect_set(F.concat(F.lit("kw:"), "_kw")).alias("_kws")))
    words = F.filter(F.split(F.upper(F.coalesce(F.col("modelo"), F.lit(""))), r"[^A-Z0-9]+"), lambda w: w != "")
    features = (texts.join(hits, "_km", "left")
                .withColumn("tokens", F.concat(words, F.coalesce(F.col("_kws"), F.array().cast("array<string>")))))

    label = StringIndexer(inputCol="b", outputCol="label", handleInvalid="skip")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18)
    nb = NaiveBayes(modelType="multinomial", smoothing=0.1)
    train = features.where(F.col("amostra") == "TREINO")
    fitted = Pipeline(stages=[label, tf, nb]).fit(train)
    labels = fitted.stages[0].labelsArray[0]
    to_label = IndexToString(inputCol="prediction", outputCol="marca_prevista", labels=labels)
    predicted = to_label.transform(fitted.stages[2].transform(tf.transform(features)))
    return predicted.select("placa", "amostra", "marca_prevista").where(F.col("amostra").isin("ALVO", "TESTE"))
