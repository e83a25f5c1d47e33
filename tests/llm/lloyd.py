"""Pure Python reference implementation of k-means (Lloyd's algorithm), using arbitrary-precision integers."""

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"
POINT_SCHEMA = "vec_id long, point array<int>"


def nearest(point, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def reference_kmeans(points, centroids, rounds):
    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for point in points:
            clusters[nearest(point, centroids)[1]].append(point)
        centroids = [
            [sum(coords) // len(cluster) for coords in zip(*cluster)] or prev
            for cluster, prev in zip(clusters, centroids)
        ]
    return centroids
