"""A stand-in for the prediction service; its scores are made up for the tests."""

from __future__ import annotations

import json


class LocalRiskModel:
    """An in-process stand-in for the prediction service.

    For a list of telemetry records (keyed by ``patient_uuid``) or a list of
    patient ids it answers one entry per distinct key with four models. Each
    probability is a multiple of 1/16 derived from the request, so it is exact in
    32-bit float; the label is 1 when the probability reaches the threshold.
    """

    MODELS = ("hypotension", "hyperkalemia", "fluid_overload", "access_failure")
    THRESHOLD = 0.5

    def __call__(self, body: str, request_id: str) -> tuple[int, str]:
        items = json.loads(body)
        if not isinstance(items, list):
            return 400, "expected a JSON list"
        scores: dict[str, int] = {}
        for item in items:
            if isinstance(item, dict):
                key = item.get("patient_uuid")
                seed = sum(int(v) for k, v in item.items()
                           if k in ("BPS", "BPD", "Pulse") and isinstance(v, (int, float)))
            else:
                key = item
                seed = sum(ord(c) for c in str(item))
            if key is None:
                continue
            scores[str(key)] = seed
        reply = []
        for key, seed in scores.items():
            idx = {str(i): name for i, name in enumerate(self.MODELS)}
            prob = {str(i): ((seed + 5 * i) % 16) / 16 for i in range(len(self.MODELS))}
            reply.append({key: {"prediction": {
                "model": idx,
                "predict": {i: int(p >= self.THRESHOLD) for i, p in prob.items()},
                "probability": prob,
                "threshold": {i: self.THRESHOLD for i in idx},
            }}})
        return 200, json.dumps(reply)
