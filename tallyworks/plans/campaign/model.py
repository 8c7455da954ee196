"""Subscription prediction: preprocessing, training, model persistence, evaluation and scoring."""

import json
import logging
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.values import recode
from tallyworks.operators.categories import column_modes
from tallyworks.operators.encoding import CodeBook, Scaler
from tallyworks.operators.evaluation import classification_report
from tallyworks.operators.logistic import LogisticModel, class_sizes, fit_logistic
from tallyworks.operators.sampling import stratified_split
from tallyworks.plans.campaign.clients import (
    IMPUTED_COLUMNS,
    KEY,
    OUTCOME,
    Campaign,
    clean_clients,
)
from tallyworks.session import create_small_dataframe, stage_as_parquet
from tallyworks.sources.results import Results, publish

log = logging.getLogger(__name__)

LABEL = "label"
# The outcomes used as training labels, and the features that are ordinal-encoded rather than treated as numeric.
LABEL_ENCODING = {"no": 0, "yes": 1}
CATEGORICAL_FEATURES = (
    "job",
    "marital",
    "education",
    "in_default",
    "housing",
    "loan",
    "month",
    "day_of_week",
)


def encode_label(clients_df: DataFrame) -> DataFrame:
    """Encode the outcome as ``label``, dropping clients whose outcome is neither ``no`` nor ``yes``."""
    labelled_df = clients_df.filter(F.col(OUTCOME).isin(*LABEL_ENCODING))
    return labelled_df.withColumn(LABEL, recode(F.col(OUTCOME), LABEL_ENCODING)).drop(
        OUTCOME
    )


def get_model_rows(campaign: Campaign) -> DataFrame:
    """Return the cleaned clients that have a label and no missing features."""
    return encode_label(campaign.cleaned()).dropna()


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state: imputation values, categorical encodings and the feature scaler."""

    fills: Mapping[str, str]
    codes: CodeBook
    scaler: Scaler

    @classmethod
    def fit(cls, df: DataFrame, fills: Mapping[str, str]) -> "Preparation":
        df = clean_clients(df, fills)
        codebook = CodeBook.fit(df, CATEGORICAL_FEATURES)
        feature_cols = [
            name for name in df.columns if name not in (KEY, LABEL, "split")
        ]
        return cls(
            fills,
            codebook,
            Scaler.fit(codebook.encode(df, code_unseen=True), feature_cols),
        )

    @property
    def features(self) -> list[str]:
        return list(self.scaler.moments)

    def apply(self, clients_df: DataFrame, code_unseen: bool = False) -> DataFrame:
        """Clean, encode and scale the features. Unseen categories become null, or an extra code with ``code_unseen``."""
        return self.scaler.scale(
            self.codes.encode(clean_clients(clients_df, self.fills), code_unseen)
        )


@dataclass(frozen=True)
class ResponseModel:
    preparation: Preparation
    classifier: LogisticModel

    @classmethod
    def fit(cls, train_df: DataFrame, preparation: Preparation) -> "ResponseModel":
        prepared_df = preparation.apply(train_df, code_unseen=True)
        classifier = fit_logistic(
            prepared_df, preparation.features, LABEL, sizes=class_sizes(train_df, LABEL)
        )
        if classifier.converged:
            log.info("The fit converged after %d iterations", classifier.iterations)
        else:
            log.warning(
                "The fit had not converged after %d iterations", classifier.iterations
            )
        return cls(preparation, classifier)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "ResponseModel":
        """Load the model that :meth:`save` or :func:`evaluate` published under ``root``."""
        artifacts = Results(spark, root)
        parameters = json.loads(artifacts.read("parameters").first()[0])
        codebook = CodeBook(parameters["coded"], artifacts.read("codes"))
        preparation = Preparation(
            parameters["fills"], codebook, Scaler(parameters["moments"])
        )
        return cls(preparation, LogisticModel(**parameters["classifier"]))

    def save(self, root: str) -> Results:
        return publish(root, self.tables())

    def tables(self) -> dict[str, DataFrame]:
        """Return the ``parameters`` and ``codes`` tables needed to reload the model, and human-readable ``weights``."""
        codebook = self.preparation.codes
        parameters = {
            "fills": self.preparation.fills,
            "coded": codebook.columns,
            "moments": self.preparation.scaler.moments,
            "classifier": asdict(self.classifier),
        }
        parameters_df = create_small_dataframe(
            codebook.table.sparkSession, [(json.dumps(parameters),)], "json string"
        )
        return {
            "parameters": parameters_df,
            "codes": codebook.table,
            "weights": self.weights(),
        }

    def weights(self) -> DataFrame:
        """Return each term's log-odds coefficient for subscribing and its odds ratio per standard deviation."""
        coefficients = {
            **self.classifier.weights,
            "intercept": self.classifier.intercept,
        }
        rows = [
            (term, weight, math.exp(weight)) for term, weight in coefficients.items()
        ]
        spark = self.preparation.codes.table.sparkSession
        return create_small_dataframe(
            spark, rows, "term string, weight double, odds_ratio double"
        )

    def score(self, clients_df: DataFrame, code_unseen: bool = False) -> DataFrame:
        """Replace the features with ``probability`` and ``predicted``, both null if a feature is missing or invalid."""
        return self.classifier.predict(
            self.preparation.apply(clients_df, code_unseen)
        ).drop(*self.preparation.features)


def build_feature_matrix(campaign: Campaign) -> DataFrame:
    """Return the key, the label, and the encoded and standardised features of every model row."""
    model_df = stage_as_parquet(get_model_rows(campaign), "model-rows")
    preparation = Preparation.fit(model_df, campaign.fills)
    return preparation.apply(model_df).select(KEY, LABEL, *preparation.features)


def train(campaign: Campaign) -> ResponseModel:
    """Fit the model on all model rows."""
    model_df = stage_as_parquet(get_model_rows(campaign), "model-rows")
    return ResponseModel.fit(model_df, Preparation.fit(model_df, campaign.fills))


def evaluate(
    campaign: Campaign,
    output_dir: str,
    strict: bool = False,
    test_fraction: float = 0.3,
    seed: int = 42,
) -> Results:
    """Fit on a stratified training split, and publish the model, its ``predictions`` and the test set ``report``.

    By default, imputation, encoding and scaling are fitted on both splits, which causes minor data leakage from the
    test set. With ``strict``, they are fitted on the training set only.
    """
    if strict:
        model_df = encode_label(clean_clients(campaign.labelled(), fills={}))
        model_df = model_df.dropna(
            subset=[name for name in model_df.columns if name not in IMPUTED_COLUMNS]
        )
    else:
        model_df = get_model_rows(campaign)
    model_df = stratified_split(
        stage_as_parquet(model_df, "model-rows"), LABEL, KEY, test_fraction, seed
    )
    train_df = model_df.filter(F.col("split") == "train")
    fit_df, fills = (
        (train_df, column_modes(train_df, IMPUTED_COLUMNS))
        if strict
        else (model_df, campaign.fills)
    )
    preparation = Preparation.fit(fit_df, fills)

    model = ResponseModel.fit(train_df, preparation)
    predictions_df = stage_as_parquet(
        model.score(model_df, code_unseen=True), "predictions"
    )
    report_df = classification_report(
        predictions_df.filter(F.col("split") == "test"), LABEL, ["predicted"]
    ).drop("predictor")
    return publish(
        output_dir,
        {"predictions": predictions_df, "report": report_df, **model.tables()},
    )


def score_clients(features_df: DataFrame, model_root: str, output_dir: str) -> Results:
    """Score labelled or unlabelled clients with a saved model and publish the ``scores``."""
    return publish(
        output_dir,
        {
            "scores": ResponseModel.load(features_df.sparkSession, model_root).score(
                features_df
            )
        },
    )
