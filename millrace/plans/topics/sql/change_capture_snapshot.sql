FROM {{change_capture_stream}}
