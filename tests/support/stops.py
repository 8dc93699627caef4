"""Fault injection to simulate a machine failure at a chosen point in a job."""


class Stopped(Exception):
    pass


def inject_failure_once(monkeypatch, target, method_name, before=False):
    """Patch a method so its next call raises ``Stopped``, either before or right after the original runs."""
    original = getattr(target, method_name)

    def fail_once(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        if not before:
            original(*args, **kwargs)
        raise Stopped

    monkeypatch.setattr(target, method_name, fail_once)
