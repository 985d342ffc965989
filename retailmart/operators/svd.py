"""Truncated SVD of the uncentred user-by-SKU matrix A.

The right singular vectors are the leading eigenvectors of ``A'A``. They are computed by a restarted block iteration
(Davidson's method with Knyazev's locally optimal restart): maintain a small orthonormal basis, compute its Ritz
vectors, and extend it with their residuals. Each pass over the purchases updates all vectors at once, so about fifteen
passes reach full precision, whereas MLlib's ``computeSVD`` runs a hundred Spark jobs, one per matrix-vector product.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.operators.sku_blocks import SkuBlock, TiledBlock, create_random_block
from retailmart.sources.scratch import materialize

# Convergence tolerances for each residual norm, relative to its eigenvalue.
STRICT_TOLERANCE = 1e-10
LOOSE_TOLERANCE = 1e-2

_OVERSAMPLING_VECTORS = 3
# An oversampling vector whose eigenvalue may reach this fraction of the smallest requested one could still replace it.
_CLOSE_EIGENVALUE_RATIO = 0.9
_BASIS_BLOCKS = 4
_MOST_PASSES = 500
# Values below this fraction of the largest eigenvalue are treated as rounding error.
_NOISE_THRESHOLD = 1e-13

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Factorization:
    """SVD result: ``singular_values`` in descending order, and ``sku_factors`` with the row of V per ``sku_id``."""

    singular_values: tuple[float, ...]
    sku_factors: DataFrame

    @property
    def rank(self) -> int:
        return len(self.singular_values)

    def spectrum(self) -> DataFrame:
        """Return the ``singular_value`` of each ``component``, numbered from 1."""
        values = pa.table(
            {
                "component": np.arange(self.rank) + 1,
                "singular_value": np.array(self.singular_values),
            }
        )
        return self.sku_factors.sparkSession.createDataFrame(
            values, "component int, singular_value double"
        )


def truncated_svd(
    pairs: DataFrame, rank: int = 5, tolerance: float = STRICT_TOLERANCE
) -> Factorization:
    """Factor the matrix whose entries are the distinct ``user_id, sku_id`` in the stored table ``pairs``.

    An entry is 1 unless there is a ``weight`` column. A matrix of lower rank gives fewer components. The sign of each
    component is arbitrary.
    """
    if rank < 1:
        raise ValueError("rank must be at least 1")
    weight = F.col("weight") if "weight" in pairs.columns else F.lit(1)
    entries = pairs.select("user_id", "sku_id", weight.cast("double").alias("weight"))
    step = rank + _OVERSAMPLING_VECTORS
    # Only allow rounding at strict tolerance: exact factors don't depend on the search directions, approximate ones do.
    with create_random_block(
        entries,
        step,
        2 * (_BASIS_BLOCKS + 1) * step,
        may_round=tolerance <= STRICT_TOLERANCE,
    ) as block:
        eigenvalues = compute_leading_eigenvalues(
            block, rank, step, tolerance, frugal=isinstance(block, TiledBlock)
        )
        return Factorization(
            tuple(np.sqrt(eigenvalues).tolist()), materialize(block.to_table())
        )


def compute_explained_shares(model: Factorization, pairs: DataFrame) -> DataFrame:
    """Return the spectrum with ``explained_share``, the cumulative fraction of the binary matrix's squared norm."""
    shares = np.minimum(
        np.cumsum(np.square(model.singular_values)) / max(pairs.count(), 1), 1.0
    )
    explained_share = F.element_at(
        F.lit(shares.tolist()).cast("array<double>"), F.col("component")
    )
    return model.spectrum().withColumn("explained_share", explained_share)


def compute_leading_eigenvalues(
    block: SkuBlock, rank: int, step: int, tolerance: float, frugal: bool = False
) -> np.ndarray:
    """Iterate a random block in place to the leading eigenvectors of ``A'A`` and return their eigenvalues.

    Between passes the block holds ``size`` basis vectors, then their products with ``A'A``, then residuals.
    Set ``frugal`` when products require a shuffle: it multiplies fewer columns, but may need an extra pass.
    """
    size, values = 0, np.zeros(0)
    for iteration in range(1, _MOST_PASSES + 1):
        gram = block.gram()
        noise_floor = _NOISE_THRESHOLD * values.max(initial=0)
        residual_norms = np.sqrt(np.diag(gram)[2 * size :])
        if size and np.all(
            residual_norms[:rank] <= np.maximum(tolerance * values[:rank], noise_floor)
        ):
            break
        is_active = residual_norms > noise_floor
        if size and frugal:
            is_active &= _select_active_vectors(
                values[: len(residual_norms)], residual_norms, rank, tolerance
            )
        directions = _basis_extension_coefficients(
            gram, size, np.flatnonzero(is_active)
        )
        if not directions.size:
            break
        block.combine(np.hstack([np.eye(len(gram))[:, : 2 * size], directions]))
        block.extend(directions.shape[1])
        size, values = _restart(block, size, step)
        _logger.info(
            "pass %d with a %s: eigenvalues %s",
            iteration,
            type(block).__name__,
            values[:rank],
        )
    else:
        raise ArithmeticError(
            f"the factorization did not converge in {_MOST_PASSES} passes"
        )

    # Use the products: they are already computed, and one power iteration closer to the eigenvectors than the basis.
    num_components = np.count_nonzero(values[:rank] > 10 * noise_floor)
    products = (
        np.eye(len(gram))[:, size : size + num_components] / values[:num_components]
    )
    block.combine(
        products @ np.linalg.inv(np.linalg.cholesky(products.T @ gram @ products)).T
    )
    return values[:num_components]


def _select_active_vectors(
    values: np.ndarray, residual_norms: np.ndarray, rank: int, tolerance: float
) -> np.ndarray:
    """Return a mask of the Ritz vectors to refine in the next pass. Shuffle size grows with their number.

    All vectors are active until the top ``rank`` meet the loose tolerance. After that, only the unconverged ones among
    those are, plus oversampling vectors with close eigenvalues. The rest stay in the basis and are rechecked each pass.
    """
    if np.any(residual_norms[:rank] > LOOSE_TOLERANCE * values[:rank]):
        return np.ones(len(values), bool)
    is_near_cutoff = (
        values[rank:] + residual_norms[rank:]
        > _CLOSE_EIGENVALUE_RATIO * values[:rank].min()
    )
    return np.append(residual_norms[:rank] > tolerance * values[:rank], is_near_cutoff)


def _orthonormal_coefficients(gram: np.ndarray) -> np.ndarray:
    """Return coefficients that orthonormalize vectors of roughly unit length, dropping linearly dependent ones."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_independent = eigenvalues > 1e-10
    return eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])


def _basis_extension_coefficients(
    gram: np.ndarray, size: int, active_indices: np.ndarray
) -> np.ndarray:
    """Return coefficients that orthonormalize the active residuals against the basis and each other."""
    columns = 2 * size + active_indices
    directions = np.eye(len(gram))[:, columns] / np.sqrt(gram[columns, columns])
    directions[:size] -= gram[:size] @ directions
    return directions @ _orthonormal_coefficients(directions.T @ gram @ directions)


def _restart(block: SkuBlock, size: int, step: int) -> tuple[int, np.ndarray]:
    """Rotate the extended basis onto its Ritz vectors, truncate it, and return its new size and the Ritz values."""
    gram = block.gram()
    num_added = len(gram) // 2 - size
    old_basis, old_products, new_basis, new_products = np.hsplit(
        np.eye(len(gram)), [size, 2 * size, 2 * size + num_added]
    )
    basis = np.hstack([old_basis, new_basis])
    products = np.hstack([old_products, new_products])

    whitening = _orthonormal_coefficients(basis.T @ gram @ basis)
    projected = whitening.T @ basis.T @ gram @ products @ whitening
    values, eigenvectors = np.linalg.eigh((projected + projected.T) / 2)
    values = values[::-1]
    rotation = whitening @ eigenvectors[:, ::-1]
    if len(values) > _BASIS_BLOCKS * step:
        # From the trailing subspace, keep the directions of the latest update to the Ritz vectors.
        leading, trailing = np.hsplit(rotation, [(_BASIS_BLOCKS - 1) * step])
        rotation = np.hstack(
            [
                leading,
                trailing
                @ np.linalg.qr(trailing.T @ basis.T @ gram @ old_basis[:, :step]).Q,
            ]
        )

    basis = basis @ rotation
    products = products @ rotation
    block.combine(
        np.hstack(
            [basis, products, products[:, :step] - basis[:, :step] * values[:step]]
        )
    )
    return rotation.shape[1], values
