"""Test the decision tree and logistic regression against MLlib, reference calculations and held-out data."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import StringIndexer

from tests import made_up_tables
from tests.support import assert_matches_sql, connect_duckdb, pairwise_auc, rows
from tillgauge.models.depth_search import search_depth
from tillgauge.models.logistic import LogisticSettings, fit_logistic
from tillgauge.models.tree import fit_tree
from tillgauge.models.tree_nodes import Node
from tillgauge.operators.features import FeatureEncoder, assemble_features
from tillgauge.plans import classifiers, pharmacy, scoring
from tillgauge.plans.rules_sql import (
    CATEGORICAL,
    OPTIONAL_MEASURES,
    TRAIN_PREDICATE,
    VALID_PREDICATE,
    WITH_CLEAN,
    WITH_CLEAN_WIDE,
    WITH_LABELLED,
    category_codes_sql,
)
from tillgauge.reports import latest_report
from tillgauge.sources.tables import read_table
from tillgauge.storage import small_table

VALID_ROW_FILTER = (
    "gender IS NOT NULL AND purchase_category IS NOT NULL AND isfinite(purchase_amount)"
)


@pytest.fixture(scope="module")
def planted(spark):
    """Build rows whose label depends on x and category parity, so no threshold on the category code separates it."""
    rng = np.random.default_rng(11)
    x = rng.normal(size=1500)
    category = np.minimum(rng.geometric(0.08, 1500), 45)
    label = (x + 2 * (category % 2) + rng.normal(size=1500) > 1).astype(float)
    records = zip(range(1500), x.tolist(), map(str, category), label.tolist())
    df = small_table(spark, "id int, x double, category string, label double", records)
    return df, FeatureEncoder.fit(df, ["category"], exclude=["id", "label"])


@pytest.mark.parametrize("depth", [5, 10])
def test_tree_sql_matches_mllib_leaf_assignments(planted, depth):
    df, _ = planted
    features_df = assemble_features(
        StringIndexer(inputCol="category", outputCol="code").fit(df).transform(df),
        ["x", "code"],
    )
    model = DecisionTreeClassifier(maxDepth=depth, maxBins=64, leafCol="leaf").fit(
        features_df
    )
    root = Node.from_mllib(model, ["x", "code"])
    leaves = list(root.leaves().values())
    for row in (
        model.transform(features_df)
        .selectExpr("*", f"{root.leaf_number_sql()} AS own")
        .collect()
    ):
        assert (row.own, leaves[row.own].probability) == (row.leaf, row.probability[1])


def test_tree_probability_equals_leaf_positive_rate(planted):
    df, encoder = planted
    tree = fit_tree(df, "label", encoder)
    scored = tree.score(df).toPandas()
    positive_rates = scored.groupby("probability").label.mean()
    assert scored.probability.count() == 1500
    assert 2 < len(positive_rates) <= 32
    np.testing.assert_allclose(positive_rates.index, positive_rates)
    assert sum(tree.importances.values()) == pytest.approx(1)
    assert tree.importances["category"] > 0.1


def test_tree_learns_high_cardinality_categorical_feature(spark, tmp_path):
    categories = np.random.default_rng(3).integers(0, 4000, 60_000).tolist()
    purchases = [
        (n, 30, "Male", 20_000, 90 if c % 5 < 2 else 10, f"c{c}", 3, 1.0)
        for n, c in enumerate(categories)
    ]
    tables = made_up_tables.write(tmp_path, purchases=purchases)
    classifiers.outcome_tree(spark, tables, str(tmp_path / "output"))
    assert (
        latest_report(spark, str(tmp_path / "output")).figures(
            "outcome_tree_assessment"
        )["auc"]
        > 0.99
    )


def test_tree_scores_all_rows_without_pooling_when_categories_outnumber_training_rows(
    table,
):
    df = table(
        "id int, category string, label double",
        [(n, f"c{n}", float(n % 2)) for n in range(200)],
    )
    tree = fit_tree(
        df.where("id >= 190"),
        "label",
        FeatureEncoder.fit(df, ["category"], exclude=["id", "label"]),
    )
    scored = tree.score(df).collect()
    assert all(
        row.probability == row.label if row.id >= 190 else row.probability in (0, 1)
        for row in scored
    )


def test_tree_is_independent_of_partitioning(spark):
    df = spark.range(40_000).selectExpr(
        "xxhash64(id) / 1e19 AS x", "int(x + xxhash64(id, 1) / 1e19 > 0) AS label"
    )
    encoder = FeatureEncoder.fit(df, [], exclude=["label"])
    assert (
        fit_tree(df.coalesce(1), "label", encoder).root
        == fit_tree(df.repartition(7), "label", encoder).root
    )


def test_depth_search_matches_fitting_each_depth(planted):
    df, encoder = planted
    train_df = df.where("id < 1000")
    test_df = df.where("id >= 1000")
    results = rows(search_depth(train_df, test_df, "label", encoder, max_depth=6))
    for depth in (1, 3, 4, 6):
        tree = fit_tree(train_df, "label", encoder, depth)
        scored = tree.score(df).orderBy("id").toPandas()
        correct = scored.label == scored.prediction
        held_out = scored[1000:]
        auc = pairwise_auc(held_out.label, held_out.probability)
        expected = (
            depth,
            1000,
            500,
            len(tree.root.leaves()),
            correct[:1000].mean(),
            correct[1000:].mean(),
            auc,
        )
        assert results[depth - 1][:-1] == pytest.approx(expected)
    assert [row[-1] for row in results].index(True) == np.argmax(
        [row[-2] for row in results]
    )


def test_logistic_expression_matches_mllib_probabilities(planted):
    df, encoder = planted
    actual = (
        fit_logistic(df, "label", encoder, LogisticSettings(strength=0.01))
        .score(df)
        .orderBy("id")
        .collect()
    )
    features_df = encoder.transform(df)
    model = LogisticRegression(regParam=0.01, elasticNetParam=0.8, maxIter=10).fit(
        features_df
    )
    expected = model.transform(features_df).orderBy("id").collect()
    assert [row.probability for row in actual] == pytest.approx(
        [row.probability[1] for row in expected]
    )
    assert {row.prediction for row in actual} == {0, 1}


@pytest.mark.parametrize("fit", [fit_tree, fit_logistic])
@pytest.mark.parametrize("only_class", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(planted, fit, only_class):
    df, encoder = planted
    model = fit(df.where(f"label = {only_class}").limit(3), "label", encoder)
    assert rows(model.score(df).select("probability", "prediction").distinct()) == [
        (only_class, only_class)
    ]


@pytest.mark.parametrize(
    ("job", "label", "least_area"),
    [
        (classifiers.outcome_tree, "outcome", 0.8),
        (classifiers.high_spender_logistic, "high_spender", 0.9),
    ],
)
def test_held_out_auc_exceeds_minimum_and_report_matches_predictions(
    spark, sample_tables, tmp_path, job, label, least_area
):
    result_df = job(spark, sample_tables, str(tmp_path))
    input_df = result_df.drop("probability", "prediction")
    test_set_sql = f"{WITH_LABELLED} SELECT {', '.join(input_df.columns)} FROM labelled WHERE {VALID_ROW_FILTER} AND NOT {TRAIN_PREDICATE}"
    assert_matches_sql(input_df, test_set_sql, sample_tables)

    scored = result_df.toPandas()
    report = latest_report(spark, str(tmp_path))
    assert (scored.prediction == (scored.probability > 0.5)).all()
    metrics = report.figures(f"{job.__name__}_assessment")
    assert metrics["auc"] == pytest.approx(
        pairwise_auc(scored[label], scored.probability)
    )
    assert metrics["auc"] > least_area
    assert metrics["accuracy"] == pytest.approx(
        (scored[label] == scored.prediction).mean()
    )
    assert sum(
        cell["n"] for cell in report.figures(f"{job.__name__}_confusion")
    ) == len(scored)

    example_counts = report.figures(f"{job.__name__}_examples")
    counts_sql = f"{WITH_LABELLED} SELECT count(*) FILTER ({label} = 1), count(*) FILTER (NOT ({VALID_ROW_FILTER})) FROM labelled"
    assert (example_counts["class_1"], example_counts["skipped"]) == connect_duckdb(
        sample_tables
    ).execute(counts_sql).fetchone()


def test_classifier_report_matches_stored_predictions(spark, odd_tables, tmp_path):
    metrics_by_model = {
        row.model_name: row
        for row in classifiers.classifier_report(
            spark, odd_tables, str(tmp_path)
        ).collect()
    }
    n_train = len(
        connect_duckdb(odd_tables).sql(
            f"FROM purchases WHERE {VALID_PREDICATE} AND {VALID_ROW_FILTER} AND {TRAIN_PREDICATE}"
        )
    )
    for name, label in {
        "outcome_tree": "outcome",
        "high_spender_logistic": "high_spender",
    }.items():
        scored = (
            latest_report(spark, str(tmp_path)).read(f"{name}_predictions").toPandas()
        )
        y_true = scored[label] == 1
        y_pred = scored.prediction == 1
        confusion_counts = [
            (y_true & y_pred).sum(),
            (~y_true & y_pred).sum(),
            (~y_true & ~y_pred).sum(),
            (y_true & ~y_pred).sum(),
        ]
        aucs = [
            pairwise_auc(scored[label], scored[score_col])
            for score_col in ("probability", "raw_score")
        ]
        expected = (
            n_train,
            len(scored),
            y_true.sum(),
            *confusion_counts,
            (y_true == y_pred).mean(),
            *aucs,
        )
        assert metrics_by_model[name][1:] == pytest.approx(expected)


def test_importances_and_odds_ratios_rank_predictive_features_first(
    spark, sample_tables
):
    importances = (
        classifiers.tree_importances(spark, sample_tables)
        .orderBy("importance_rank")
        .collect()
    )
    assert [row.feature for row in importances[:2]] == [
        "purchase_amount",
        "purchase_category",
    ]
    assert (len(importances), sum(row.importance for row in importances)) == (
        6,
        pytest.approx(1),
    )

    odds_ratios = (
        classifiers.logit_odds_ratios(spark, sample_tables)
        .orderBy("odds_rank")
        .collect()
    )
    assert (len(odds_ratios), odds_ratios[0].feature) == (7, "spending_score")
    assert [row.odds_ratio for row in odds_ratios] == pytest.approx(
        np.exp([row.coefficient for row in odds_ratios])
    )
    assert odds_ratios == sorted(
        odds_ratios, key=lambda row: (-row.odds_ratio, row.feature)
    )


def load_encoded_rows(tables, split_predicate):
    query = f"{WITH_LABELLED} FROM {category_codes_sql('labelled', 'purchases')} WHERE {VALID_ROW_FILTER} AND {split_predicate}"
    return connect_duckdb(tables).sql(query).df()


@pytest.fixture(scope="module")
def odd_rules(spark, odd_tables):
    """Map each node ID to its exported rule and the train and test rows routed to it by applying the rules in pandas."""
    rules = {
        rule.node_id: rule
        for rule in classifiers.tree_rules(spark, odd_tables).collect()
    }
    rows_by_node = {
        1: [
            load_encoded_rows(odd_tables, predicate)
            for predicate in (TRAIN_PREDICATE, f"NOT {TRAIN_PREDICATE}")
        ]
    }
    for node_id, rule in sorted(rules.items()):
        for subset in rows_by_node[node_id] if rule.feature else ():
            values = subset[rule.feature]
            left_mask = (
                values.isin(rule.left_values)
                if rule.feature in CATEGORICAL
                else values <= rule.threshold
            )
            rows_by_node.setdefault(2 * node_id, []).append(subset[left_mask])
            rows_by_node.setdefault(2 * node_id + 1, []).append(subset[~left_mask])
    return {
        node_id: (rules[node_id], *subsets) for node_id, subsets in rows_by_node.items()
    }


def gini_decreases(nodes):
    """Return the feature and row-weighted Gini impurity decrease for each split."""
    impurity = {
        node_id: 2 * len(train) * train.outcome.var(ddof=0)
        for node_id, (_, train, _) in nodes.items()
    }
    return [
        (
            rule.feature,
            impurity[node_id] - impurity[2 * node_id] - impurity[2 * node_id + 1],
        )
        for node_id, (rule, _, _) in nodes.items()
        if rule.feature
    ]


def test_tree_rules_report_correct_row_counts_per_node(odd_rules):
    for rule, train, test in odd_rules.values():
        expected = (
            len(train),
            train.outcome.sum(),
            len(test),
            test.outcome.sum(),
            train.outcome.mean(),
        )
        assert rule[4:] == pytest.approx(expected)
    null_patterns = {
        tuple(field is None for field in rule[1:4]) for rule, _, _ in odd_rules.values()
    }
    assert null_patterns == {
        (True, True, True),
        (False, False, True),
        (False, True, False),
    }
    assert all(gain > 0 for _, gain in gini_decreases(odd_rules))


def test_held_out_probability_equals_leaf_training_positive_rate(
    spark, odd_tables, odd_rules
):
    leaves = [
        (train, test) for rule, train, test in odd_rules.values() if not rule.feature
    ]
    expected = [
        (amount, train.outcome.mean())
        for train, test in leaves
        for amount in test.purchase_amount
    ]
    scored_df = classifiers.outcome_tree(spark, odd_tables).select(
        "purchase_amount", "probability"
    )
    np.testing.assert_allclose(rows(scored_df), sorted(expected))


def test_importances_equal_normalized_impurity_decrease(spark, odd_tables, odd_rules):
    splits = gini_decreases(odd_rules)
    total_gain = sum(gain for _, gain in splits)
    for feature, importance, _ in classifiers.tree_importances(
        spark, odd_tables
    ).collect():
        assert importance == pytest.approx(
            sum(gain for name, gain in splits if name == feature) / total_gain
        )


def test_reported_coefficients_reproduce_held_out_log_odds(spark, odd_tables):
    weights = {
        row.feature: row.coefficient
        for row in classifiers.logit_odds_ratios(spark, odd_tables).collect()
    }
    test = load_encoded_rows(odd_tables, f"NOT {TRAIN_PREDICATE}")
    weighted_sums = sum(
        weight * test[f"{name}_indexed" if name in CATEGORICAL else name]
        for name, weight in weights.items()
    )
    probability = (
        classifiers.high_spender_logistic(spark, odd_tables).toPandas().probability
    )
    intercepts = np.sort(np.log(probability / (1 - probability))) - np.sort(
        weighted_sums
    )
    assert any(weights.values())
    np.testing.assert_allclose(intercepts, intercepts[0])


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_logit_without_leak_converges_to_minimum_loss(spark, request, tmp_path, tables):
    tables = request.getfixturevalue(tables)
    terms = dict(classifiers.logit_without_leak(spark, tables, str(tmp_path)).collect())
    assert list(terms) == [
        "intercept",
        "age",
        "annual_income",
        "total_purchases",
        "gender",
        "purchase_category",
    ]
    assert latest_report(spark, str(tmp_path)).figures("fit")["converged"]

    query = f"""{WITH_LABELLED}
        SELECT high_spender, age, annual_income, total_purchases, gender_indexed, purchase_category_indexed
        FROM {category_codes_sql("labelled", "purchases")} WHERE {VALID_ROW_FILTER} AND {TRAIN_PREDICATE}"""
    data = np.array(connect_duckdb(tables).sql(query).fetchall())
    y, x = data[:, 0], data[:, 1:]
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = (x - mean) / std

    def compute_loss(intercept, weights):
        margin = intercept + z @ weights
        return np.mean(np.logaddexp(0, margin) - y * margin) + np.sum(
            0.008 * np.abs(weights) + 0.001 * weights**2
        )

    # Compute a reference solution with proximal gradient descent, which is slow but converges reliably.
    intercept, weights = 0.0, np.zeros(5)
    for _ in range(3000):
        error = 1 / (1 + np.exp(-intercept - z @ weights)) - y
        intercept, updated_weights = (
            intercept - error.mean(),
            weights - z.T @ error / len(y) - 0.002 * weights,
        )
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - 0.008, 0
        )
    fitted_intercept, *coefficients = terms.values()
    assert (
        compute_loss(fitted_intercept + mean @ coefficients, std * coefficients)
        < compute_loss(intercept, weights) + 1e-7
    )


def test_saved_tree_scores_each_record_once_and_ignores_spending_score(
    spark, odd_tables, tmp_path
):
    result_df = scoring.score_new_purchases(spark, odd_tables, str(tmp_path))
    is_valid_sql = f"coalesce({VALID_PREDICATE} AND {VALID_ROW_FILTER}, false)"
    is_known_sql = " AND ".join(
        f"{name} IN (SELECT {name} FROM purchases WHERE {is_valid_sql})"
        for name in CATEGORICAL
    )
    status_sql = f"CASE WHEN NOT {is_valid_sql} THEN 'invalid' WHEN {is_known_sql} THEN 'scored' ELSE 'unseen' END AS status"
    assert_matches_sql(
        result_df.selectExpr(
            "record_id", "status", "isnotnull(probability + prediction) AS has_scores"
        ),
        f"SELECT *, status = 'scored' AS has_scores FROM (SELECT DISTINCT record_id, {status_sql} FROM purchase_feed)",
        odd_tables,
    )

    feed_df = read_table(spark, odd_tables, "purchase_feed")
    without_score_df = feed_df.drop("spending_score")
    assert rows(
        scoring.score_records(without_score_df, latest_report(spark, str(tmp_path)))
    ) == rows(result_df)
    scored = (
        result_df.join(feed_df, "record_id")
        .where("status = 'scored' AND spending_score > 0")
        .toPandas()
    )
    assert (
        pairwise_auc(
            scored.spending_score > scored.spending_score.median(), scored.probability
        )
        > 0.8
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(pharmacy.tree_predict, "outcome"), (pharmacy.logit_predict, "high_spender")],
)
@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_uses_optional_features_and_skips_rows_missing_them(
    spark, request, tables, job, label
):
    tables = request.getfixturevalue(tables)
    result_df = job(spark, tables)
    has_optional_sql = " AND ".join(f"isfinite({name})" for name in OPTIONAL_MEASURES)
    input_df = result_df.drop("raw_score", "probability", "prediction")
    test_set_sql = f"""{WITH_LABELLED.replace(WITH_CLEAN, WITH_CLEAN_WIDE)}
        SELECT {", ".join(input_df.columns)} FROM labelled WHERE {VALID_ROW_FILTER} AND {has_optional_sql} AND NOT {TRAIN_PREDICATE}"""
    assert_matches_sql(input_df, test_set_sql, tables)
    scored = result_df.drop("customer_id").toPandas()
    assert scored.notna().all(axis=None)
    assert pairwise_auc(scored[label], scored.probability) > 0.7


def test_empty_training_set_keeps_test_rows_unscored(spark, tmp_path):
    # Customer 3 is assigned to the test split.
    purchases = [
        (3, 30, "Male", 20_000, score, "Food", 3, 1.0 * score) for score in (10, 20, 30)
    ]
    tables = made_up_tables.write(tmp_path, purchases=purchases)
    report_rows = rows(classifiers.classifier_report(spark, tables))
    assert [row[1:] for row in report_rows] == [
        (0, 3, 1, 0, 0, 2, 1, 2 / 3, None, None)
    ] * 2
    depth_results = rows(classifiers.tree_depth_search(spark, tables))
    assert [row[1:] for row in depth_results] == [
        (0, 3, 0, None, None, None, False)
    ] * 8


def test_models_handle_empty_tables(spark, empty_tables):
    for job in (
        classifiers.outcome_tree,
        classifiers.high_spender_logistic,
        scoring.score_new_purchases,
    ):
        assert rows(job(spark, empty_tables)) == []
    assert rows(classifiers.tree_rules(spark, empty_tables)) == []
    assert {
        row.importance
        for row in classifiers.tree_importances(spark, empty_tables).collect()
    } == {0}
    assert {
        row.odds_ratio
        for row in classifiers.logit_odds_ratios(spark, empty_tables).collect()
    } == {None}
