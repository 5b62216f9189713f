"""Text encoder: text to a fixed-width sentence vector.

Tokens are lower-cased maximal runs of Unicode letters and digits; they are
feature-hashed into ``width`` buckets (Weinberger et al., 2009), weighted by
inverse document frequency and L2-normalised.  Hashing needs no vocabulary
pass and no driver-side dictionary, so encoding is a narrow, per-row step at
any scale; only the IDF weights (``width`` numbers) are fitted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer

from tessera.functions.text import WORD_PATTERN
from tessera.ml import stages as S


@dataclass(frozen=True)
class EncoderSpec:
    """How text becomes a vector; its fingerprint is stored with every model."""
    width: int = 512
    pattern: str = WORD_PATTERN
    idf: bool = True
    min_doc_freq: int = 1

    @property
    def fingerprint(self) -> str:
        return f"hashing-tf/width={self.width}/tokens={self.pattern}/idf={int(self.idf)}/l2"


def encoder_stages(spec: EncoderSpec) -> list:
    """Tokenizer, hashing, optional IDF and normaliser stages (text -> features)."""
    tok = RegexTokenizer(inputCol=S.TEXT, outputCol=S.TOKENS, pattern=spec.pattern,
                         gaps=False, toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol=S.TOKENS, outputCol=S.TF, numFeatures=spec.width)
    stages = [tok, tf]
    if spec.idf:
        stages.append(IDF(inputCol=S.TF, outputCol=S.TFIDF, minDocFreq=spec.min_doc_freq))
        norm_in = S.TFIDF
    else:
        norm_in = S.TF
    stages.append(Normalizer(inputCol=norm_in, outputCol=S.FEATURES, p=2.0))
    return stages
