"""Logistic regression model that predicts death from the disease using age, sex, symptoms and comorbidities."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, exp, isnull, lit, when

from casemart.functions.cases import age_in_years, flag
from casemart.functions.dates import parse_date
from casemart.functions.text import clean, cleaned_value_in
from casemart.model import (
    AGE,
    AGE_TEXT,
    COMORBIDITIES,
    CONFIRMED,
    DIED_OF_DISEASE,
    MALE,
    NOTIFIED,
    SOURCE_ORDER,
    RECOVERED,
    SYMPTOMS,
    YES,
)
from casemart.operators.literals import create_local_dataframe
from casemart.operators.sizing import spread
from casemart.storage.scratch import materialize
from casemart.storage.store import TableStore

MODEL_TABLE = "death_risk_model"
TRAINING_PERIOD = (date(2020, 1, 1), date(2021, 12, 31))
FEATURES = ("age_decades", "age_unknown", "male", *SYMPTOMS, *COMORBIDITIES)

_MAX_PLAUSIBLE_AGE = 120
_INTERCEPT = "intercept"
_RIDGE_PENALTY = 1e-4


def build_case_features(
    extract: DataFrame, training_period: tuple[date, date] = TRAINING_PERIOD
) -> DataFrame:
    """Return the confirmed cases with their `FEATURES`, a `label` (1 died, 0 recovered) and a `split`.

    Labelled cases notified in the training period are `train`, so the `test` cases measure out-of-time performance.
    """
    outcome = clean("evolucao")
    cases = spread(
        extract.filter(cleaned_value_in("classificacao", CONFIRMED)), SOURCE_ORDER
    ).select(
        SOURCE_ORDER,
        when(outcome == RECOVERED, 0)
        .when(outcome == DIED_OF_DISEASE, 1)
        .alias("label"),
        parse_date(NOTIFIED.column).alias("day"),
        age_in_years(AGE_TEXT).alias(AGE),
        flag("sexo", MALE).alias("male"),
        *(flag(name, YES).alias(name) for name in (*SYMPTOMS, *COMORBIDITIES)),
    )
    is_valid_age = col(AGE).between(0, _MAX_PLAUSIBLE_AGE)
    in_training_period = col("day").between(*training_period)
    return cases.withColumns(
        {
            "split": when(isnull("label"), "unlabelled")
            .when(in_training_period, "train")
            .otherwise("test"),
            "age_decades": when(is_valid_age, col(AGE) / 10).otherwise(0.0),
            "age_unknown": (~is_valid_age).cast("int"),
        }
    ).select(SOURCE_ORDER, "label", "split", *FEATURES)


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression coefficients for the log-odds of death: an intercept and one weight per feature."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, features: DataFrame) -> "RiskModel":
        """Fit on the `train` split, aggregating identical cases into weighted rows to reduce the optimizer's input."""
        weighted_cases = (
            features.filter(col("split") == "train")
            .groupBy("label", *FEATURES)
            .agg(count("*").alias("n"))
        )
        # A pseudocount of 0.5 per class, a standard weak prior, keeps the coefficients finite when a class is absent.
        prior = create_local_dataframe(
            features.sparkSession, [(0, 0.5), (1, 0.5)], "label int, n double"
        )
        examples = weighted_cases.unionByName(
            prior.withColumn("age_unknown", lit(1)), allowMissingColumns=True
        ).fillna(0)
        vectors = materialize(examples).select(
            "label", "n", array_to_vector(array(*FEATURES)).alias("features")
        )
        model = LogisticRegression(
            weightCol="n", regParam=_RIDGE_PENALTY, tol=1e-4
        ).fit(vectors)
        return cls(
            model.intercept,
            dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)),
        )

    @classmethod
    def load(cls, store: TableStore) -> "RiskModel":
        weights = dict(store.read(MODEL_TABLE).collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def save(self, store: TableStore) -> None:
        """Save the model as a table of terms and weights so that any tool can read it."""
        terms = [(_INTERCEPT, self.intercept), *self.weights.items()]
        store.save(
            MODEL_TABLE,
            create_local_dataframe(store.spark, terms, "term string, weight double"),
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Return each case from `build_case_features` with its `risk`, the predicted probability of death."""
        log_odds = sum(
            (col(name) * self.weights[name] for name in FEATURES), lit(self.intercept)
        )
        return features.select(
            SOURCE_ORDER, "label", "split", (1 / (1 + exp(-log_odds))).alias("risk")
        )
