"""Single-machine reference implementations for testing logic that has no SQL equivalent."""

import csv
import io
import re
import zipfile
from datetime import datetime

import numpy as np
import pandas as pd

from spokeflow.schemas import RIDE_FIELDS

CLUSTERING_COLUMNS = ["start_lat", "start_lon", "end_lat", "end_lon", "duration"]


def open_archives(archives: list[dict]) -> dict[int, dict[str, bytes] | None]:
    """Map each archive ID, in ascending order, to its members, or ``None`` if unreadable."""
    members_by_archive = {}
    for row in sorted(archives, key=lambda row: row["archive_id"]):
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"] or b""))
            members = {
                entry.filename: archive.read(entry) for entry in archive.infolist()
            }
        except zipfile.BadZipFile:
            members = None
        members_by_archive[row["archive_id"]] = members
    return members_by_archive


def list_csv_members(archives: list[dict]) -> list[tuple[int, str, bytes]]:
    return [
        (archive_id, name, content)
        for archive_id, members in open_archives(archives).items()
        for name, content in (members or {}).items()
        if name.lower().endswith(".csv")
    ]


def get_latest_members(archives: list[dict]) -> dict[str, tuple[int, bytes]]:
    return {
        name: (archive_id, content)
        for archive_id, name, content in list_csv_members(archives)
    }


def parse_text_rows(content: bytes) -> list[tuple]:
    """Parse each CSV data line into its line number and nine text fields."""
    lines = re.split("\r?\n", content.decode("utf-8", "replace"))
    non_blank = [
        (line_no, line)
        for line_no, line in enumerate(lines, start=1)
        if line.strip(" ")
    ]
    if not non_blank:
        return []
    (header,) = csv.reader([non_blank[0][1].removeprefix("\ufeff")])
    names = [name.strip(" ").encode().lower().decode() for name in header]
    rows = []
    for line_no, line in non_blank[1:]:
        fields = next(csv.reader([line])) if '"' in line else line.split(",")
        first_by_name = dict(reversed(list(zip(names, fields, strict=False))))
        rows.append(
            (
                line_no,
                *[first_by_name.get(f.header.lower()) or None for f in RIDE_FIELDS],
            )
        )
    return rows


def parse_typed_rows(content: bytes) -> list[tuple]:
    types = [field.type for field in RIDE_FIELDS]
    return [
        (line_no, *map(_cast_value, texts, types))
        for line_no, *texts in parse_text_rows(content)
    ]


def _cast_value(text: str | None, sql_type: str) -> str | int | datetime | None:
    if text is None or sql_type == "string":
        return text
    text = text.strip(" ")
    if sql_type == "timestamp_ntz":
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return None
        return timestamp if timestamp.isoformat(" ", "seconds") == text else None
    if not re.fullmatch(r"[+-]?[0-9]+(\.0)?", text):
        return None
    number = int(text.removesuffix(".0"))
    limit = 2**31 if sql_type == "int" else 2**63
    return number if -limit <= number < limit else None


def features(
    df: pd.DataFrame, wide: bool, learned_on: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Return z-scores of the numeric and one-hot encoded categorical features."""
    train_features = _build_raw_features(df if learned_on is None else learned_on, wide)
    std = train_features.std(ddof=0).where(lambda value: value > 1e-12, np.inf)
    aligned = _build_raw_features(df, wide).reindex(
        columns=train_features.columns, fill_value=0.0
    )
    return (aligned - train_features.mean()) / std


def _build_raw_features(df: pd.DataFrame, wide: bool) -> pd.DataFrame:
    records = []
    for row in df.itertuples():
        start_time = row.start_ts.to_pydatetime()
        cycle_fractions = {
            "weekday": (
                start_time.weekday() if wide else start_time.isoweekday() % 7 + 1
            )
            / 7,
            "week": start_time.isocalendar().week / 53,
            "month": (start_time.month - 1) / 12,
            "minute": start_time.minute / 60,
            "hour": start_time.hour / 24,
        }
        record = {"start_lat": row.start_lat, "start_lon": row.start_lon}
        for part, fraction in cycle_fractions.items():
            record[f"sin_{part}"] = np.sin(2 * np.pi * fraction)
            record[f"cos_{part}"] = np.cos(2 * np.pi * fraction)
        if row.member_type is not None:
            record[f"member_type={row.member_type}"] = 1.0
        if wide:
            record[f"hour_weekday={start_time.hour}_{start_time.weekday()}"] = 1.0
        if wide and row.member_type is not None:
            record[f"member_weekday={row.member_type}_{start_time.weekday()}"] = 1.0
        if "ride_cluster" in df:
            record[f"ride_cluster={row.ride_cluster}"] = 1.0
        records.append(record)
    return pd.DataFrame(records).fillna(0.0)


def predict_least_squares(train_df: pd.DataFrame, test_df: pd.DataFrame) -> np.ndarray:
    x = features(train_df, wide=False).to_numpy()
    y = train_df.label.to_numpy()
    coefs = np.linalg.lstsq(x, y - y.mean(), rcond=1e-9)[0]
    return (
        y.mean() + features(test_df, wide=False, learned_on=train_df).to_numpy() @ coefs
    )


def predict_ridge(train_df: pd.DataFrame, test_df: pd.DataFrame) -> np.ndarray:
    x = features(train_df, wide=True).to_numpy()
    y = train_df.label.to_numpy()
    coefs = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ (y - y.mean()))
    return (
        y.mean() + features(test_df, wide=True, learned_on=train_df).to_numpy() @ coefs
    )


def fit_lasso_coefficients(x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    """Fit lasso by coordinate descent directly on the feature matrix, which must be z-scored."""
    coefs = np.zeros(x.shape[1])
    residual = y - y.mean()
    while True:
        prev_coefs = coefs.copy()
        for j in np.flatnonzero((coefs != 0) | (abs(residual @ x) / len(y) > alpha)):
            unpenalized = residual @ x[:, j] / len(y) + coefs[j]
            thresholded = np.sign(unpenalized) * max(abs(unpenalized) - alpha, 0)
            residual = residual - x[:, j] * (thresholded - coefs[j])
            coefs[j] = thresholded
        if abs(coefs - prev_coefs).max() < 1e-13:
            return coefs


def rmse(label: np.ndarray, prediction: np.ndarray) -> float:
    return float(np.sqrt(np.mean((np.asarray(label) - np.asarray(prediction)) ** 2)))


def member_mean_rmse(df: pd.DataFrame) -> float:
    """Return the holdout RMSE of predicting the mean training label per member type."""
    train_df = df[df.split == "train"]
    holdout_df = df[df.split == "holdout"]
    means = holdout_df.member_type.map(train_df.groupby("member_type").label.mean())
    return rmse(holdout_df.label, means.fillna(train_df.label.mean()))


def z_scores(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    """Standardize the clustering columns with the mean and standard deviation of ``train_df``."""
    std = train_df[CLUSTERING_COLUMNS].std(ddof=0)
    return (
        (df[CLUSTERING_COLUMNS] - train_df[CLUSTERING_COLUMNS].mean()) / std
    ).to_numpy()


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def fit_route_kmeans(
    points: pd.DataFrame, k: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """Run ten k-means iterations from the busiest routes' means; return centroids and sizes."""
    z = z_scores(points, points)
    routes = points.groupby(["start_station_id", "end_station_id"]).indices
    top_routes = sorted(routes, key=lambda route: (-len(routes[route]), route))[:k]
    centroids = np.array([z[routes[route]].mean(axis=0) for route in top_routes])
    for _ in range(10):
        assignments = squared_distances(z, centroids).argmin(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = z[assignments == cluster].mean(axis=0)
    return centroids, np.bincount(assignments, minlength=len(centroids))
