"""Language model clients. Any object that implements the ``ChatClient`` protocol can be used."""

import hashlib
import json
import urllib.request
from dataclasses import dataclass
from typing import Protocol

from barmill.runtime import pickle_modules_by_value

pickle_modules_by_value(__name__)


class ChatClient(Protocol):
    def chat(
        self, model: str, system_message: str, prompt: str, max_tokens: int
    ) -> str:
        """Return the model's response, or raise an exception if the call fails."""


@dataclass(frozen=True)
class DigestClient:
    """Stub client for dry runs that returns a SHA-256 digest of the messages and token limit.

    Set ``max_prompt_length`` to reject longer prompts, simulating a limited context window.
    """

    max_prompt_length: int | None = None

    def chat(
        self, model: str, system_message: str, prompt: str, max_tokens: int
    ) -> str:
        if self.max_prompt_length is not None and len(prompt) > self.max_prompt_length:
            raise ValueError(f"the prompt has over {self.max_prompt_length} characters")
        return hashlib.sha256(
            f"{system_message}\n{prompt}\n{max_tokens}".encode()
        ).hexdigest()


@dataclass(frozen=True)
class HttpChatClient:
    """HTTP client for a model server that exposes the ``chat/completions`` JSON API at ``url``."""

    url: str
    timeout_seconds: float = 300.0

    def chat(
        self, model: str, system_message: str, prompt: str, max_tokens: int
    ) -> str:
        messages = {"system": system_message, "user": prompt}
        body = {
            "model": model,
            "max_tokens": max_tokens,
            "messages": [
                {"role": role, "content": content} for role, content in messages.items()
            ],
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
