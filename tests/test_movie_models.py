"""Test the invariants and model quality of word embeddings and taste models."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextpick.kernels.forest import Forest
from nextpick.operators import text as text_operators
from nextpick.operators.taste import fit_taste_model, predict_taste
from nextpick.plans import movie_features, movie_hybrid, movie_search, movie_taste
from nextpick.plans.common_sql import MOVIE_VECTORS, TOKENS
from nextpick.plans.movie_features_sql import DESCRIPTION_VOCABULARY
from nextpick.plans.movie_taste_sql import MOVIE_TRAINING_SET
from nextpick.runtime import session_settings
from nextpick.settings import ForestSettings
from nextpick.sources.store import Store
from nextpick.sources.tables import Locations
from tests.awkward_tables import HOT_VIEWER
from tests.support import (
    TIGHT_LIMITS,
    assert_same_rows,
    make_df,
    run_sql_to_pandas,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

SMALL_FOREST = ForestSettings(trees=10, depth=5)
ALTERNATE_CLUSTER_SETTINGS = TIGHT_LIMITS | {"spark.sql.shuffle.partitions": 3}


def cosine_similarity_matrix(embeddings):
    matrix = np.stack(embeddings)
    normalized = matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
    )
    return normalized @ normalized.T


@pytest.mark.parametrize("tokens_per_shard", [1_000_000, 50_000])
def test_cooccurring_words_have_similar_embeddings(
    spark, large_sample, monkeypatch, tokens_per_shard
):
    monkeypatch.setattr(text_operators, "_TOKENS_PER_SHARD", tokens_per_shard)
    words = movie_features.learn_word_vectors(spark, large_sample).toPandas()
    top_words = words.nlargest(200, "occurrences")
    docs = run_sql_to_pandas(
        large_sample, f"WITH {TOKENS} SELECT tokens FROM tokenized"
    ).tokens.map(set)
    term_doc = np.array(
        [[word in doc for doc in docs] for word in top_words.word], float
    )
    cooccurs = term_doc @ term_doc.T > np.outer(
        term_doc.sum(axis=1), term_doc.mean(axis=1)
    )
    similarity = cosine_similarity_matrix(top_words.embedding)
    off_diag = ~np.eye(200, dtype=bool)
    assert (
        similarity[cooccurs & off_diag].mean()
        > similarity[~cooccurs & off_diag].mean() + 0.1
    )


def test_word_vectors_are_unique_and_independent_of_cluster_settings(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_operators, "_TOKENS_PER_SHARD", 100)
    monkeypatch.setattr(text_operators, "_ANCHOR_WORDS", 3)
    with session_settings(spark, ALTERNATE_CLUSTER_SETTINGS):
        words = movie_features.learn_word_vectors(spark, awkward, tmp_path)
    assert words.select("embedding").distinct().count() == words.count()
    assert_same_rows(movie_features.learn_word_vectors(spark, awkward), words)
    expected = run_sql(awkward, DESCRIPTION_VOCABULARY).drop_columns("n_movies")
    assert_same_rows(words.drop("embedding"), expected)
    source = Locations(awkward, published={"word_vectors": tmp_path})
    embedded = movie_features.embed_movies_stored_vectors(spark, source)
    assert embedded.where("n_known < n_tokens").isEmpty()


def test_learns_vector_for_single_word_vocabulary(spark):
    docs = make_df(spark, "movie_id int, tokens array<string>", [(1, ["a"]), (2, [])])
    one_word_doc, empty_doc = (
        text_operators.with_learned_vectors(docs).orderBy("movie_id").collect()
    )
    assert all(one_word_doc.vector) and not any(empty_doc.vector)


def test_same_genre_movies_have_similar_embeddings(spark, large_sample):
    vectors = movie_features.learn_movie_vectors(spark, large_sample).toPandas()
    genres = run_sql_to_pandas(
        large_sample, f"WITH {TOKENS} SELECT row_index, title, genre FROM movies"
    )
    assert len(vectors) == len(genres)
    movies = vectors.merge(genres).sample(2000, random_state=0)
    similarity = cosine_similarity_matrix(movies.embedding)
    same_genre = movies.genre.values[:, None] == movies.genre.values
    assert (
        similarity[same_genre & ~np.eye(2000, dtype=bool)].mean()
        > similarity[~same_genre].mean() + 0.02
    )


def test_movie_vectors_depend_only_on_tokens(spark, awkward):
    vectors = movie_features.learn_movie_vectors(spark, awkward).toPandas()
    movies = vectors.merge(run_sql_to_pandas(awkward, f"WITH {TOKENS} FROM tokenized"))
    assert (movies.n_tokens == movies.tokens.map(len)).all()
    assert (movies.embedding.map(np.any) == (movies.n_tokens > 0)).all()
    assert (
        movies.embedding.map(tuple).groupby(movies.tokens.map(tuple)).nunique().max()
        == 1
    )


@pytest.mark.parametrize("least_similar", [False, True])
def test_similar_movies_from_learned_vectors(spark, awkward, least_similar):
    titles = ["Movie 0", 'It\'s "Quoted"', "No such movie"]
    similar_movies = movie_search.find_similar_movies(
        spark, awkward, titles=titles, least_similar=least_similar
    ).toPandas()
    assert set(similar_movies.target) == set(titles[:2])
    for target, rows in similar_movies.sort_values("rank").groupby("target"):
        assert list(rows["rank"]) == list(range(1, 31))
        scores = list(rows.score.round(6))
        assert scores == sorted(scores, reverse=not least_similar)
        assert (target in set(rows.title)) == (scores[0] == 1) == (not least_similar)


def test_recommends_unrated_movies_from_highly_rated_genres(spark, large_sample):
    recs = (
        movie_taste.recommend_movies_by_taste(spark, large_sample)
        .toPandas()
        .sort_values("rank")
    )
    movies = run_sql_to_pandas(
        large_sample, f"WITH {TOKENS} SELECT title, description, genre FROM movies"
    )
    ratings = run_sql_to_pandas(large_sample, "FROM personal_ratings")
    assert (
        list(recs["rank"]) == list(range(1, 21)) and recs.score.is_monotonic_decreasing
    )
    assert not recs.title.isin(ratings.title).any()
    examples = movies.merge(ratings.dropna())
    genres = recs.merge(movies).drop_duplicates("rank").genre
    genre_means = examples.groupby("genre").rating.mean()
    assert (genres.map(genre_means) > examples.rating.mean()).mean() > 0.7


def test_enriched_text_concatenates_configured_columns(spark, awkward):
    recs = movie_taste.recommend_movies_enriched_text(
        spark, awkward, forest=SMALL_FOREST, length=9
    )
    text_expr = "genre || ' ' || writer_1 || ' ' || description AS full_description"
    expected = run_sql_to_pandas(
        awkward, f"SELECT DISTINCT title, {text_expr} FROM movie_catalog"
    )
    assert len(recs.toPandas().merge(expected)) == 9


def test_saved_model_reproduces_predictions(spark, awkward, tmp_path):
    predictions = movie_taste.predict_movie_taste(
        spark, awkward, tmp_path, forest=SMALL_FOREST
    )
    model_path = Store(spark, tmp_path).latest().path_of("taste_model")
    assert_same_rows(
        movie_taste.predict_movie_taste(spark, awkward, saved_model=model_path),
        predictions,
    )
    movies = predictions.toPandas()
    examples = movies.merge(
        run_sql_to_pandas(awkward, "FROM personal_ratings WHERE isfinite(rating)")
    )
    assert (
        movies.n_examples.sum()
        == len(examples)
        == run_sql(awkward, MOVIE_TRAINING_SET).num_rows
    )
    assert movies.prediction.between(examples.rating.min(), examples.rating.max()).all()
    assert ((examples.prediction - examples.rating) ** 2).mean() < examples.rating.var(
        ddof=0
    )


def test_empty_training_set_produces_no_predictions(spark, awkward, empty):
    source = Locations(
        awkward, {"personal_ratings": f"{empty}/personal_ratings.parquet"}
    )
    assert movie_taste.recommend_movies_by_taste(spark, source).isEmpty()
    predictions = movie_taste.predict_movie_taste(spark, source)
    assert set(collect_sorted_rows(predictions.select("n_examples", "prediction"))) == {
        (0, None)
    }


def test_model_fits_two_examples_and_handles_unseen_categories(spark):
    schema = "title string, vector array<double>, rating double, copies bigint"
    model = fit_taste_model(
        make_df(spark, schema, [("A", [0, 1], 4, 1), ("B", [2, 3], 5, 1)])
    )
    movies = make_df(spark, "vector array<double>", [([0, 1],), ([2, 3],), ([7, 7],)])
    first, second, unseen = (
        row.prediction for row in predict_taste(model, movies).collect()
    )
    # A bootstrap sample omits an example 37% of the time; that tree then predicts the other
    # example's rating or the mean.
    assert (first, second) == pytest.approx((4.3, 4.7), abs=0.15) and 4 <= unseen <= 5


def test_heavily_weighted_example_is_sampled_by_every_tree(spark):
    schema = "title string, vector array<double>, rating double, copies bigint"
    rows = [
        (str(n), [n], 5 if n == 20 else 1, 10**6 if n == 20 else 1) for n in range(40)
    ]
    examples = make_df(spark, schema, rows)
    predictions = predict_taste(fit_taste_model(examples, SMALL_FOREST), examples)
    assert predictions.where("title = '20'").first().prediction == pytest.approx(
        5, abs=0.01
    )


def test_cross_validation_rmse_beats_mean_baseline(spark, large_sample):
    result = movie_taste.cross_validate_taste_model(
        spark, large_sample, forest=SMALL_FOREST
    )
    expected = run_sql(large_sample, MOVIE_TRAINING_SET).select(["title", "rating"])
    assert_same_rows(result.select("title", "rating"), expected)
    predictions = result.toPandas()
    assert (
        set(predictions.fold) == {1, 2, 3, 4, 5}
        and predictions.groupby("title").fold.nunique().max() == 1
    )
    assert (
        np.sqrt(((predictions.prediction - predictions.rating) ** 2).mean())
        < predictions.rating.std()
    )


@pytest.mark.parametrize("name", ["predict_movie_taste", "taste_models_per_viewer"])
def test_predictions_are_independent_of_cluster_settings(spark, awkward, name):
    expected = getattr(movie_taste, name)(spark, awkward).toArrow()
    with session_settings(spark, ALTERNATE_CLUSTER_SETTINGS):
        assert_same_rows(getattr(movie_taste, name)(spark, awkward), expected)


def test_per_viewer_models_learn_opposite_preferences(
    spark, sample, tmp_path, any_limits
):
    sql = "SELECT title, min(v1) AS v1 FROM embedded GROUP BY title HAVING count(*) = 1"
    titles = list(
        run_sql_to_pandas(sample, f"WITH {MOVIE_VECTORS} {sql} ORDER BY v1").title
    )
    low, high = titles.pop(30), titles.pop(-30)
    ratings = np.linspace(1, 5, len(titles))
    viewers = {"viewer_id": np.repeat([1, 2], len(titles)), "title": titles * 2}
    write_tables(
        tmp_path, planted=viewers | {"rating": np.append(ratings, ratings[::-1])}
    )
    source = Locations(sample, {"viewer_ratings": f"{tmp_path}/planted.parquet"})
    predictions = movie_taste.taste_models_per_viewer(
        spark, source, titles=[low, high]
    ).toPandas()
    scores = predictions.set_index(["viewer_id", "title"]).prediction
    assert (
        max(scores[1, low], scores[2, high]) < 2.3
        and min(scores[1, high], scores[2, low]) > 3.7
    )


def test_hybrid_recommendations_match_preferred_genres_include_cold_start_and_are_reproducible(
    spark, large_sample, tmp_path
):
    published = movie_hybrid.recommend_movies_hybrid(spark, large_sample, tmp_path)
    first_genre_sql = "SELECT title, min(split_part(genre, '|', 1)) AS genre FROM movies GROUP BY title"
    titles = run_sql_to_pandas(large_sample, f"WITH {TOKENS} {first_genre_sql}")
    ratings = run_sql_to_pandas(
        large_sample, "FROM viewer_ratings WHERE viewer_id IS NOT NULL"
    )
    examples = ratings[np.isfinite(ratings.rating)].merge(titles)
    recs = published.toPandas().merge(titles)
    assert recs.viewer_id.value_counts().to_dict() == dict.fromkeys(
        examples.viewer_id, 20
    )
    assert recs.merge(ratings).empty and (recs.n_ratings == 0).any()
    assert (
        recs.n_ratings == recs.title.map(examples.title.value_counts()).fillna(0)
    ).all()
    assert recs.sort_values("rank").groupby("viewer_id").score.diff().max() <= 0

    ratings_by_viewer = examples.groupby("viewer_id").rating
    examples["lift"] = examples.rating - ratings_by_viewer.transform("mean")
    genre_lifts = examples.groupby(["viewer_id", "genre"], as_index=False).lift.mean()
    active_viewer_recs = recs[recs.viewer_id.map(ratings_by_viewer.size()) >= 30]
    assert (active_viewer_recs.merge(genre_lifts, how="left").lift > 0).mean() > 0.65
    metrics = Store(spark, tmp_path).read("held_out_error").first()
    assert metrics.rmse < metrics.viewer_mean_rmse
    rescored = movie_hybrid.recommend_movies_hybrid(
        spark, large_sample, saved_model=tmp_path
    )
    assert_same_rows(rescored, published)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_hybrid_recommender_handles_edge_case_and_empty_tables(spark, request, tables):
    recs = movie_hybrid.recommend_movies_hybrid(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    assert recs.empty == (tables == "empty") and np.isfinite(recs.score).all()


def test_scores_all_unrated_targets_for_each_viewer(spark, awkward):
    sql = f"""
        WITH {MOVIE_VECTORS},
        viewers AS (
            SELECT viewer_id, count(*) AS n_examples, min(rating) AS low, max(rating) AS high
            FROM embedded JOIN viewer_ratings USING (title)
            WHERE isfinite(rating) AND viewer_id IS NOT NULL GROUP BY ALL),
        targets AS (SELECT title FROM embedded INTERSECT SELECT title FROM lookup_targets),
        offers AS (FROM viewers, targets)
        FROM offers ANTI JOIN viewer_ratings USING (viewer_id, title)"""
    expected = run_sql_to_pandas(awkward, sql)
    predictions = movie_taste.taste_models_per_viewer(spark, awkward).toPandas()
    joined = predictions.merge(expected)
    assert len(joined) == len(predictions) == len(expected) > 0
    assert joined.prediction.between(joined.low, joined.high).all()


def test_per_viewer_models_are_independent(spark, awkward, tmp_path):
    ratings = pq.read_table(awkward / "viewer_ratings.parquet")
    write_tables(
        tmp_path, fewer=ratings.filter(pc.field("viewer_id") != HOT_VIEWER)[::-1]
    )
    filtered_source = Locations(
        awkward, {"viewer_ratings": f"{tmp_path}/fewer.parquet"}
    )
    all_predictions = movie_taste.taste_models_per_viewer(spark, awkward)
    expected = all_predictions.where(f"viewer_id != {HOT_VIEWER}")
    assert_same_rows(
        movie_taste.taste_models_per_viewer(spark, filtered_source), expected
    )


def test_forest_kernel_matches_mllib_accuracy(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 5))
    vectors[:, 0] = rng.integers(0, 4, 900)
    y_true = 3 + vectors[:, 0] % 2 + np.tanh(vectors[:, 1]) * (vectors[:, 2] > 0)
    ratings = y_true + rng.normal(0, 0.2, 900)
    examples = pd.DataFrame(
        {"title": "A", "vector": list(vectors), "rating": ratings, "copies": 1}
    )
    model = fit_taste_model(spark.createDataFrame(examples[:300]))
    mllib_preds = (
        predict_taste(model, spark.createDataFrame(examples[300:]))
        .toPandas()
        .prediction.values
    )
    forest = Forest(
        vectors[:300], ratings[:300], np.ones(300, int), range(100), 10, 4, seed=1
    )
    kernel_preds = forest.predict(vectors[300:])
    assert np.std(kernel_preds - y_true[300:]) < min(
        1.15 * np.std(mllib_preds - y_true[300:]), 0.5 * y_true.std()
    )
    assert np.corrcoef(kernel_preds, mllib_preds)[0, 1] > 0.98


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.floats(-9, 9),
            st.integers(0, 2),
            st.integers(1, 10),
            st.integers(1, 1000),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_forest_kernel_predictions_stay_within_rating_range(examples):
    data = np.array(examples)
    vectors = data[:, :2]
    ratings = data[:, 2] / 2
    weights = data[:, 3].astype(int)
    forest = Forest(vectors, ratings, weights, range(10), 10, 4, seed=1)
    predictions = forest.predict(np.vstack([vectors, [99, 99]]))
    assert (
        ratings.min() - 1e-9
        <= predictions.min()
        <= predictions.max()
        <= ratings.max() + 1e-9
    )
    single_trees = [
        Forest(vectors, ratings, weights, [tree_id], 10, 4, seed=1)
        for tree_id in range(10)
    ]
    np.testing.assert_allclose(
        sum(tree.predict(vectors) for tree in single_trees) / 10, predictions[:-1]
    )
